"""Language of texts, also where they switch language, by a linear-chain conditional random field.

Words are scored by their affixes, letter n-grams and spelling, and neighbours
by learned transitions; the forward-backward algorithm gives each word's
probability for each language. A document's language is the one with the
largest mean probability over its words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import in_fold
from ledgerwatch.sources.tables import read_table

#: The model is fitted on about this many labelled texts, drawn from all of them by a hash of the text.
TRAIN_TEXTS = 4000
UNDETERMINED = "und"

FEATURES = 1 << 16
WINDOW_WORDS = 24
STEPS, WINDOWS_PER_STEP, RATE = 250, 192, 0.3

#: Words scored together by a task, and words it remembers.
BLOCK_WORDS = 2_000_000
REMEMBERED = 600_000

#: Words; a longer run without spaces counts as several.
_WORD = re.compile(r"\S{1,48}")


def words_of(text: str) -> list[str]:
    """Lower-cased words of a text, with runs of over 48 characters split."""
    return _WORD.findall(text.lower())


def has_letter(text: str) -> bool:
    """Whether any character is a letter; digits and signs such as fractions aren't."""
    return any(map(str.isalpha, text))


def word_features(word: str) -> list[int]:
    """Numbers of a word's spelling, of its first and last letters, and of its letter trigrams; none without letters."""
    if not has_letter(word):
        return []
    coded = f"<{word}>".encode()
    found = {b"w" + coded, b"p" + coded[:3], b"p" + coded[:4], b"s" + coded[-3:], b"s" + coded[-4:]}
    found.update(coded[i : i + 3] for i in range(len(coded) - 2))
    return [zlib.crc32(f) % FEATURES for f in found]


class LanguageModel:
    """Feature weights, transitions and the languages they stand for."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((FEATURES, len(languages)), np.float32)
        self.moves = np.zeros((len(languages), len(languages)))

    def emissions(self, words: list[str]) -> np.ndarray:
        """Score of each word for each language; words without letters score 0."""
        features = [word_features(w) for w in words]
        sizes = np.fromiter(map(len, features), np.int64, len(words))
        flat = np.fromiter((f for own in features for f in own), np.int64, int(sizes.sum()))
        out, filled = np.zeros((len(words), len(self.languages)), np.float32), sizes > 0
        if len(flat):
            out[filled] = np.add.reduceat(self.weights[flat], (np.cumsum(sizes) - sizes)[filled], axis=0)
        return out

    def messages(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Weights of words and moves, and what the words up to each word and those after it say about its language.

        ``scores`` holds the words of all texts, one text after the other.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        move = np.exp(self.moves - self.moves.max()).astype(np.float32)
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts longer than t
        forward, backward = np.empty_like(emit), np.empty_like(emit)
        state = None
        for t in range(longest):
            at = starts[: active[t]] + t
            state = emit[at] if state is None else (state[: active[t]] @ move) * emit[at]
            state /= state.sum(axis=1, keepdims=True)
            forward[at] = state
        back = np.ones((len(sizes), emit.shape[1]), np.float32)
        for t in range(longest - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            backward[at] = back[:n]
            state = (back[:n] * emit[at]) @ move.T
            back[:n] = state / state.sum(axis=1, keepdims=True)
        return emit, move, forward, backward

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's language probabilities."""
        _, _, forward, backward = self.messages(scores, lengths)
        forward *= backward
        return forward / forward.sum(axis=1, keepdims=True)

    def marginals_and_pairs(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of each word, and of each pair of neighbours within a text."""
        emit, move, forward, backward = self.messages(scores, lengths)
        first = np.delete(np.arange(len(scores)), np.cumsum(lengths) - 1)
        pairs = forward[first, :, None] * move * (emit * backward)[first + 1, None, :]
        own = forward * backward
        return own / own.sum(axis=1, keepdims=True), pairs / pairs.sum(axis=(1, 2), keepdims=True)


def fit_languages(rows: list[tuple[str, str]], steps: int = STEPS, seed: int = 11) -> LanguageModel:
    """Fit a model to (text, language) rows by gradient steps on windows of words.

    A third of the windows join the words of two texts, so that the transitions
    learn how a text switches language.
    """
    model = LanguageModel(sorted({lang for _, lang in rows}))
    draw, number = np.random.default_rng(seed), {lang: i for i, lang in enumerate(model.languages)}
    texts = [(words_of(t), number[lang]) for t, lang in rows if t and t.strip()]
    if len(model.languages) < 2 or not texts:
        return model
    known: dict[str, list[int]] = {}
    steepness, steep_moves = np.full_like(model.weights, 1e-3), np.full_like(model.moves, 1e-3)
    for _ in range(steps):
        words, labels = [], []
        for _ in range(WINDOWS_PER_STEP):
            cuts = [0, int(draw.integers(1, WINDOW_WORDS)), WINDOW_WORDS] if draw.random() < 1 / 3 else [0, WINDOW_WORDS]
            for low, high in zip(cuts, cuts[1:]):
                text, label = texts[draw.integers(len(texts))]
                at = int(draw.integers(len(text)))
                words += [text[(at + k) % len(text)] for k in range(high - low)]
                labels += [label] * (high - low)
        scores, gold = model.emissions(words), np.array(labels)
        lengths = np.full(WINDOWS_PER_STEP, WINDOW_WORDS)
        slope, pairs = model.marginals_and_pairs(scores, lengths)
        slope[np.arange(len(gold)), gold] -= 1
        flat, owner = [], []
        for i, w in enumerate(words):
            own = known.setdefault(w, word_features(w))
            flat += own
            owner += [i] * len(own)
        used, place = np.unique(flat, return_inverse=True)
        step = np.stack([np.bincount(place, slope[owner, k], len(used)) for k in range(slope.shape[1])], axis=1) / WINDOWS_PER_STEP
        steepness[used] += step**2
        model.weights[used] -= RATE * step / np.sqrt(steepness[used])
        # Expected and seen moves between neighbours.
        seen = np.zeros_like(model.moves)
        side = gold.reshape(WINDOWS_PER_STEP, WINDOW_WORDS)
        np.add.at(seen, (side[:, :-1].ravel(), side[:, 1:].ravel()), 1)
        step_moves = (pairs.sum(axis=0) - seen) / WINDOWS_PER_STEP
        steep_moves += step_moves**2
        model.moves -= 0.1 * step_moves / np.sqrt(steep_moves)
    return model


def drawn_rows(labelled: DataFrame, most: int = TRAIN_TEXTS) -> list[tuple[str, str]]:
    """About ``most`` rows (text, lang) of ``labelled``, chosen by a hash of the text; copies count once."""
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, most / max(usable.count(), 1))
    part = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    return sorted({(r.text, r.lang) for r in part.limit(2 * most).collect()})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each text of ``docs`` (doc_id, text): doc_id, lang_pred, score and shares.

    ``score`` is the mean probability of the predicted language over the words;
    ``shares`` gives that mean for each language. A text without letters, or a
    null, is ``und`` with score 0 and no shares; so is every text if the model
    knows no language. Repeated rows are judged each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(frame: pd.DataFrame, model: LanguageModel, place: dict[str, int], scores: list[np.ndarray]) -> pd.DataFrame:
        texts = [words_of(t) if t and has_letter(t) and model.languages else [] for t in frame["text"]]
        new = list({w for words in texts for w in words if w not in place})
        place.update(zip(new, range(len(place), len(place) + len(new))))
        scores[0] = np.concatenate([scores[0], model.emissions(new)])
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ids = np.fromiter((place[w] for words in texts for w in words), np.int64, int(lengths.sum()))
        out = pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": UNDETERMINED, "score": 0.0, "shares": [{} for _ in texts]})
        some = np.flatnonzero(lengths)
        if len(some):
            marginal = model.marginals(scores[0][ids], lengths[some])
            mean = np.add.reduceat(marginal, (np.cumsum(lengths) - lengths)[some], axis=0, dtype=np.float64) / lengths[some, None]
            out.loc[some, "lang_pred"] = np.array(model.languages, object)[mean.argmax(axis=1)]
            out.loc[some, "score"] = np.minimum(mean.max(axis=1), 1.0)
            shares = out["shares"].to_numpy()
            for i, own in zip(some, mean.tolist()):
                shares[i] = dict(zip(model.languages, own))
            out["shares"] = shares
        return out

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        place: dict[str, int] = {}
        scores = [model.emissions([])]
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum().to_numpy() // (6 * BLOCK_WORDS)
            for block in np.unique(size):
                if len(place) > REMEMBERED:
                    place, scores = {}, [model.emissions([])]
                yield judged(batch[size == block].reset_index(drop=True), model, place, scores)

    keyed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = keyed.mapInPandas(run, "doc_id string, lang_pred string, score double, shares map<string,double>")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def identify_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = fit_languages(drawn_rows(docs.where(~F.coalesce(held_out, F.lit(False)))))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
