"""Toxicity of texts by a support vector machine on a subsequence string kernel.

The kernel compares a word with a landmark, a piece of an insult found in the
labelled texts, by the letter subsequences they share; each letter in a gap
lowers a subsequence's weight, so spaced-out and padded insults still match. The
values for all landmarks, put through the Nyström transform, are the features of
a linear machine, whose margin is turned into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import cut, in_fold
from ledgerwatch.sources.tables import read_table

#: The model is fitted on about this many labelled texts, drawn from all of them by a hash of the id.
TRAIN_TEXTS = 5000
#: A landmark occurs in this many toxic texts, and is this many times as frequent in them as in others.
TOXIC_TEXTS, TOXIC_RATIO = 5, 12
LANDMARK_LETTERS = range(4, 13)

#: Letters in a subsequence and the weight of each letter that it spans.
SUBSEQUENCE, DECAY = 3, 0.8
#: A landmark meets a word that holds this share of its neighbouring letters in order, up to this many places apart.
SHARED_PAIRS, PAIR_SPAN = 0.6, 3
#: Kernel values are raised to this power, so that near misses count for little.
POWER = 4

#: A landmark is compared with the start of a word: with as many letters as its own and some to spare for inserted ones.
#: Longer words are also compared from each of their later letters on.
SPARE_LETTERS = 3
LETTERS = LANDMARK_LETTERS[-1] + SPARE_LETTERS
#: Texts that a task scores at once, words that it remembers from earlier ones, and letters of words that it compares at once.
TEXTS_AT_ONCE = 500
REMEMBERED = 100_000
LETTERS_AT_ONCE = 25_000
#: Pairs of a word and a landmark whose kernels are computed at once; each takes about 5 kB.
PAIRS_AT_ONCE = 4_000

#: From this score on, a text counts as toxic.
TOXIC_SCORE = 0.3

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?\n]+")
_SPELLED_OUT = re.compile(r"(?<!\S)(?:\S\s){3,}\S(?!\S)")


def words_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and those spelled out letter by letter."""
    text = (text or "").lower()
    return set(text.split()) | {"".join(m.split()) for m in _SPELLED_OUT.findall(text)}


def plain(word: str) -> str:
    """A word's letters after a mark for its start, which lets a landmark stand for the start of a word."""
    return "^" + _NOT_LETTERS.sub("", word)


def coded(pieces: list[str]) -> np.ndarray:
    """Letter codes of the first letters of each piece, padded with 0."""
    return np.array(pieces, f"U{LETTERS}").view(np.uint32).reshape(len(pieces), LETTERS).astype(np.int64)


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of the words without their other signs, then of the parts between those; and the word of each row.

    What is longer than a row has more rows, one from each later letter on.
    """
    pieces, owner = [], []
    for i, word in enumerate(words):
        found = [plain(word)]
        if len(found[0]) <= len(word) and len(parts := [p for p in _NOT_LETTERS.split(word) if len(p) > 3]) > 1:
            found += ["^" + p for p in parts]
        if len(found[0]) > LETTERS:
            found += ["^" + found[0][k : k + LETTERS - 1] for k in range(2, len(found[0]) - LANDMARK_LETTERS[0] + 2)]
        pieces += found
        owner += [i] * len(found)
    return coded(pieces), np.array(owner, np.int64)


def in_parts(words: Iterable[str]) -> Iterator[list[str]]:
    """The words in lists of about LETTERS_AT_ONCE letters; a longer word comes alone."""
    part, size = [], 0
    for word in words:
        if part and size + len(word) > LETTERS_AT_ONCE:
            yield part
            part, size = [], 0
        part.append(word)
        size += len(word)
    if part:
        yield part


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted kernel of the rows of two arrays of letter codes, over subsequences of SUBSEQUENCE letters."""
    n, width, size = len(a), a.shape[1], b.shape[1]
    same = [[np.where((a[:, i] == b[:, j]) & (a[:, i] > 0), DECAY**2, 0.0) for i in range(width)] for j in range(size)]
    # before[j, i]: weight of the common subsequences of the first i and j letters, counted as if they ran on to there.
    before = np.ones((size + 1, width + 1, n))
    for _ in range(1, SUBSEQUENCE):
        now = np.zeros_like(before)
        for j in range(1, size + 1):
            run = np.zeros(n)
            for i in range(1, width + 1):
                run = DECAY * run + same[j - 1][i - 1] * before[j - 1, i - 1]
                now[j, i] = DECAY * now[j - 1, i] + run
        before = now
    return sum(same[j][i] * before[j, i] for j in range(size) for i in range(width))


def likeness(codes: np.ndarray, landmarks: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Normalized kernel (0 to 1) of each row's start with its landmark, as long as it or with inserted letters.

    The landmarks have equal lengths; ``own`` is the kernel of each with itself.
    """
    size = landmarks.shape[1]
    best = np.zeros(len(codes))
    wide = codes[:, : size + SPARE_LETTERS]
    near = np.flatnonzero(subsequence_kernel(wide, landmarks) >= 0.5 * own)
    for start in (codes[near, :size], wide[near]):
        if len(near):
            value = subsequence_kernel(start, landmarks[near]) / np.sqrt(own[near] * np.maximum(subsequence_kernel(start, start), 1e-9))
            best[near] = np.maximum(best[near], np.minimum(value, 1))
    return best


class ToxicityModel:
    """Landmarks and the linear machine over their kernel values."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self.codes = coded(landmarks)
        self.sizes = np.array([len(piece) for piece in landmarks])
        self.own = subsequence_kernel(self.codes, self.codes)
        everyone = np.indices((len(landmarks),) * 2).reshape(2, -1)
        own = self.compare(self.codes, *everyone).reshape(len(landmarks), len(landmarks)).T
        values, vectors = np.linalg.eigh(np.minimum(own, own.T) ** POWER)
        self.transform = vectors / np.sqrt(np.maximum(values, 0.1))
        self.weights, self.offset, self.slope, self.shift = np.zeros(len(landmarks)), 0.0, 1.0, -3.0
        # Index of the landmarks by their neighbouring letters.
        self.alphabet = np.array(sorted({ord(c) for c in "".join(landmarks)}))
        pairs = sorted({p for piece in landmarks for p in zip(piece, piece[1:])})
        self.pair = np.full((self.alphabet.size + 1,) * 2, len(pairs))
        self.pair_of_landmark = np.zeros((len(pairs), len(landmarks)), np.float32)
        for i, (a, b) in enumerate(pairs):
            self.pair[np.searchsorted(self.alphabet, ord(a)), np.searchsorted(self.alphabet, ord(b))] = i
            self.pair_of_landmark[i] = [a + b in piece for piece in landmarks]

    def compare(self, codes: np.ndarray, rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        """Likeness of rows of letter codes with landmarks, pair by pair; landmarks of one length go together."""
        found = np.zeros(len(rows))
        for size in np.unique(self.sizes[landmarks]):
            pairs = np.flatnonzero(self.sizes[landmarks] == size)
            for part in np.array_split(pairs, len(pairs) // PAIRS_AT_ONCE + 1):
                found[part] = likeness(codes[rows[part]], self.codes[landmarks[part], :size], self.own[landmarks[part]])
        return found

    def near(self, codes: np.ndarray) -> np.ndarray:
        """Which rows of letter codes hold enough of each landmark's neighbouring letters in order."""
        place = np.minimum(np.searchsorted(self.alphabet, codes), self.alphabet.size - 1)
        known = np.where(self.alphabet[place] == codes, place, self.alphabet.size)
        held = np.zeros((len(codes), len(self.pair_of_landmark) + 1), np.float32)
        rows = np.arange(len(codes))[:, None]
        for gap in range(1, PAIR_SPAN + 1):
            held[rows, self.pair[known[:, :-gap], known[:, gap:]]] = 1
        return held[:, :-1] @ self.pair_of_landmark >= SHARED_PAIRS * self.pair_of_landmark.sum(axis=0)

    def matches(self, words: Iterable[str]) -> dict[str, np.ndarray]:
        """Kernel values, relative to the landmark's own and at most 1, of the words that match any landmark."""
        found: dict[str, np.ndarray] = {}
        for part in in_parts(words) if self.landmarks else ():
            codes, owner = letters(part)
            values = np.zeros((len(part), len(self.landmarks)), np.float32)
            rows, near = np.nonzero(self.near(codes))
            np.maximum.at(values, (owner[rows], near), self.compare(codes, rows, near) ** POWER)
            found |= {part[i]: values[i].copy() for i in np.flatnonzero(values.max(axis=1) > 0.1)}
        return found

    def scores(self, texts: Iterable[str | None], seen: set[str], matched: dict[str, np.ndarray]) -> np.ndarray:
        """Probability of toxicity of each text; a text is described by its best match for each landmark."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(self.best_matches(texts, seen, matched)) + self.shift, -40, 40)))

    def best_matches(self, texts: Iterable[str | None], seen: set[str], matched: dict[str, np.ndarray]) -> np.ndarray:
        """Best match of each text for each landmark; words in ``seen`` have their kernel values in ``matched``."""
        sets = [words_of(t) for t in texts]
        words = set().union(*sets)
        if len(seen) > REMEMBERED:  # most words are rare, so only those that have just come again stay
            seen &= words
            for word in matched.keys() - words:
                del matched[word]
        new = words - seen
        matched.update(self.matches(new))
        seen.update(new)
        best = np.zeros((len(sets), len(self.landmarks)))
        for row, words in zip(best, sets):
            for word in words & matched.keys():
                np.maximum(row, matched[word], out=row)
        return best

    def margins(self, matches: np.ndarray) -> np.ndarray:
        return matches @ self.transform @ self.weights + self.offset


def find_landmarks(rows: DataFrame, toxic: int, clean: int) -> list[str]:
    """All starts of words that are TOXIC_RATIO times as frequent in toxic texts; the most telling first, none within another.

    The tasks count the starts; only those that pass both tests reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 200):
                counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
                for text, label in batch[low : low + 200].itertuples(index=False):
                    counts[label].update({w[:n] for w in map(plain, words_of(text)) for n in LANDMARK_LETTERS if n <= len(w)})
                for label, found in filter(lambda item: item[1], counts.items()):
                    yield pd.DataFrame({"piece": list(found), "toxic": label, "n": list(found.values())}, columns=["piece", "toxic", "n"])

    counted = rows.select("text", "toxic").mapInPandas(count, "piece string, toxic int, n long").groupBy("piece").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("others")
    )
    gain = F.col("bad") - TOXIC_RATIO * toxic / max(clean, 1) * F.col("others")
    pieces = {r.piece: r.gain for r in counted.where(F.col("bad") >= TOXIC_TEXTS).select("piece", gain.alias("gain")).where("gain > 0").collect()}
    found: list[str] = []
    for piece in sorted(pieces, key=lambda p: (-pieces[p], -len(p), p)):
        if not any(piece.startswith(f) or f.startswith(piece) for f in found):
            found.append(piece)
    return found


def kernel_values(rows: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best matches of every text and of the telling sentences of toxic ones; their labels; and which are whole texts."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[str] = set()
        matched: dict[str, np.ndarray] = {}
        for batch in batches:
            for low in range(0, len(batch), 200):
                texts = batch[low : low + 200].assign(whole=True)
                sentences = texts[texts.toxic == 1].assign(text=lambda t: t.text.map(_SENTENCE_END.split), whole=False).explode("text")
                parts = pd.concat([texts, sentences])
                best = shared.value.best_matches(parts.text, seen, matched)
                keep = parts.whole.to_numpy(bool) | (best.max(axis=1) > 0.5)
                yield pd.DataFrame({"best": list(best[keep]), "toxic": parts.toxic[keep].to_numpy(), "whole": parts.whole[keep].to_numpy()})

    values = rows.select("text", "toxic").mapInPandas(match, "best array<double>, toxic int, whole boolean").collect()
    return np.array([r.best for r in values]), np.array([r.toxic for r in values]), np.array([r.whole for r in values])


def fit_toxicity(rows: DataFrame) -> ToxicityModel:
    """Fit the machine (squared hinge loss, classes weighted alike) and its probabilities to ``rows`` (text, toxic).

    Toxic texts also teach by those of their sentences that match a landmark, so
    that one insult is enough. Texts stay in the tasks: the driver sees one number
    for each landmark and text.
    """
    rows = cut(rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism))
    held = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    model = ToxicityModel(find_landmarks(rows, held.get(1, 0), held.get(0, 0)))
    if not model.landmarks:
        return model
    x, toxic, whole = kernel_values(rows, model)
    y = 2 * toxic - 1
    weight = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    z, w = np.column_stack([x @ model.transform, np.ones(len(x))]), np.zeros(len(model.landmarks) + 1)
    ridge = np.diag([*np.full(len(model.landmarks), 1e-3), 1e-9])
    for _ in range(100):  # Newton steps, which give landmarks of few texts their full weight too
        wrong = weight * (y * (z @ w) < 1)
        last, w = w, np.linalg.solve(z.T @ (wrong[:, None] * z) + ridge, z.T @ (wrong * y))
        if np.allclose(last, w):
            break
    model.weights, model.offset = w[:-1], float(w[-1])
    margin, toxic = model.margins(x[whole]), toxic[whole]  # probabilities are those of whole texts
    model.slope, model.shift = 1.0, 0.0
    for _ in range(100):  # Newton steps of a logistic fit with softened targets
        p = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -30, 30)))
        target = np.where(toxic == 1, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((1 - toxic).sum() + 2))
        slope = np.array([((target - p) * margin).sum(), (target - p).sum()])
        v = p * (1 - p)
        bend = np.array([[(v * margin**2).sum(), (v * margin).sum()], [(v * margin).sum(), v.sum()]]) + 1e-3 * np.eye(2)
        change = np.clip(np.linalg.solve(bend, slope), -1, 1)
        model.slope, model.shift = model.slope + change[0], model.shift + change[1]
    return model


def drawn_rows(docs: DataFrame, labels: DataFrame, most: int = TRAIN_TEXTS) -> DataFrame:
    """About ``most`` labelled texts, chosen by a hash of the id: (text, toxic) from docs (doc_id, text) and labels (doc_id, toxic)."""
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    share = min(1.0, most / max(usable.count(), 1))
    part = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * most)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(part), "doc_id")
    return rows.select(F.col("text").cast("string").alias("text"), "toxic").limit(2 * most)


def score_texts(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE) -> DataFrame:
    """The rows of ``docs`` with ``toxicity`` (0 to 1) and ``is_toxic`` added.

    A null or empty text has the score of a text without insults. Repeated rows
    are scored each. Columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: set[str] = set()
        matched: dict[str, np.ndarray] = {}
        for texts in batches:
            parts = (texts[low : low + TEXTS_AT_ONCE].to_pylist() for low in range(0, len(texts), TEXTS_AT_ONCE))
            yield pa.array(np.concatenate([np.empty(0), *(shared.value.scores(part, seen, matched) for part in parts)]))

    return docs.withColumn("toxicity", toxicity(F.col("text").cast("string"))).withColumn("is_toxic", F.col("toxicity") >= threshold)


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labelled ones is held out from training."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_fold("doc_id", 4, 2)
    model = fit_toxicity(drawn_rows(docs, read_table(spark, data_dir, "labels").where(~held_out)))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted")
    )
