"""Scoring texts with a probabilistic suffix tree over words.

The tree predicts each word from the longest retained context of up to three
words before it. A context that occurs twice or more is retained if the words
after it diverge enough from what its parent, the context without its first
word, predicts; both tests are the same for a corpus of any size, so the tree
grows with the corpus. It lives in a Spark table. Tasks hold the part of it that
occurs most; what a text has of the rest is joined.

A word's probability after a retained context is its parent's, changed by a
factor for all words (the share left to the parent) and one more for each word
seen there. The first belongs to the context and the second to the context with
the word, both word sequences. So a text's score is a sum over the sequences in
it, and each sequence needs one value.

Nearly every word of a corpus begins a sequence to count and to look up. They
travel between tasks in blocks: a row holds what one task has of one range of
keys, as arrays in binary columns.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import StepTables, brief_shuffles, cut_packed, in_fold
from ledgerwatch.sources.tables import read_table

#: Words of context at most; how often a longer sequence must occur to count; the bits that a context must save in all;
#: the weight of its parent in smoothing.
MAX_CONTEXT = 3
MIN_COUNT = 2
MIN_GAIN_BITS = 15.0
PARENT_WEIGHT = 5.0

#: Bytes of text that a task works on at once, and sequences that it counts before it hands them on.
HELD_BYTES = 2_000_000
HELD_COUNTS = 4_000_000

#: Values that every task holds, those of the commonest sequences. All others are joined.
HELD_VALUES = 2_000_000

#: Bytes of text for each range of keys, so that a task gathers about as much at any size of the corpus.
RANGE_BYTES = 8_000_000

#: Tasks skip most sequences that a table lacks by a bitmap of 2 ** FILTER_BITS places, of which a sequence takes one for
#: each of FILTER_SHIFTS. When a large table fills it, more sequences are shuffled in vain, but none is missed.
FILTER_BITS = 27
FILTER_SHIFTS = (37, 31, 25)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


#: The end of a text, which also precedes its first word; no UTF-8 text holds this byte.
_END = 0xFF

_LETTERS = np.array([xxhash.xxh3_64_intdigest(bytes([i])) for i in range(256)], np.uint64)
_IN_WORD = bytes(i not in b" \t\n\v\f\r" for i in range(256))


def sequence_key(context: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Keys of sequences, from those of the sequence without its last word and without its first."""
    return (context ^ (context >> np.uint64(29))) * _FACTOR + rest


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** bits powers of _FACTOR, and of its inverse, modulo 2 ** 64."""
    inverse = pow(int(_FACTOR), -1, 1 << 64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, base, np.uint64))) for base in (int(_FACTOR), inverse))


def word_keys(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of the words in ``data``, which begins with a word and ends with a space, and each word's first byte.

    A key is a polynomial of the word's letters: A-Z count as a-z, and words end at ASCII white space.
    """
    letters = np.frombuffer(data.lower(), np.uint8)
    in_word = np.frombuffer(data.translate(_IN_WORD), bool)
    edges = np.concatenate([[0], np.flatnonzero(in_word[1:] != in_word[:-1]) + 1])
    first, end = edges[::2], edges[1::2]
    powers, inverse = _powers(len(letters).bit_length())
    # Sums over all of the data, so that a word's is a difference, moved back to where its powers begin.
    sums = _LETTERS.take(letters)
    sums *= powers[: len(letters)]
    np.cumsum(sums, out=sums)
    key = (sums[end - 1] - np.where(first > 0, sums[first - 1], np.uint64(0))) * inverse[first]
    return (key ^ (key >> np.uint64(32))) * _FACTOR, letters[first]


def keyed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the words of some texts, with an end before and after each text, and for each word the place of its text."""
    parts, size, first = [], 0, 0

    def out() -> tuple[np.ndarray, np.ndarray]:
        key, letter = word_keys(b"".join(b"\xff %b \xff " % part for part in parts))
        return key, first + ((np.cumsum(letter == _END) - 1) >> 1)

    for text in texts.cast(pa.binary()):
        parts.append(text.as_py() or b"")
        size += len(parts[-1])
        if size > HELD_BYTES:
            yield out()
            parts, size, first = [], 0, first + len(parts)
    if parts:
        yield out()


def _among(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which keys have all their places in the bitmap."""
    block = places[keys >> np.uint64(70 - FILTER_BITS)]
    found = np.uint64(1)
    for shift in FILTER_SHIFTS:
        found = found & (block >> ((keys >> np.uint64(shift)) & np.uint64(63)))
    return found == 1


def _range_bits(texts: DataFrame) -> int:
    """How many first bits of a key tell its range."""
    size = texts.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max(1, (size // RANGE_BYTES).bit_length())


def _pack(values: np.ndarray, ends: np.ndarray | None = None) -> pa.Array:
    """One binary value for each part of ``values``; the parts end at ``ends``, or all is one part."""
    ends = np.array([len(values)]) if ends is None else ends
    offsets = np.concatenate([[0], ends * values.itemsize]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All values packed in a column, in the order of its rows."""
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype)


def _ranges(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The ranges that sorted keys fall in, and where each one ends."""
    key_range = (keys >> np.uint64(64 - bits)).astype(np.int64)
    ends = np.append(np.flatnonzero(key_range[1:] != key_range[:-1]) + 1, len(keys))
    return key_range[ends - 1], ends


def _alike(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each key is, by ascending key, and how often it occurs."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return order[first], np.diff(np.append(first, len(keys)))


def _in_parts(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The same rows, a few megabytes at a time, which is what Spark then holds of them at once."""
    rows = max(1, blocks.num_rows * 4_000_000 // max(1, blocks.nbytes))
    for at in range(0, blocks.num_rows, rows):
        yield blocks.slice(at, rows)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of all words and ends: key, n."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered(batches, 1, None):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (held[0].view(np.int64), held[3])], ["key", "n"])

    return texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _gathered(batches: Iterable[pa.RecordBatch], length: int, shorter: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Sequences in some texts, about HELD_COUNTS at a time: sorted keys, context, rest and occurrences."""
    held, size = [], 0

    def out() -> tuple[np.ndarray, ...]:
        context, rest = (np.concatenate(column) for column in zip(*held))
        held.clear()
        key = context if length == 1 else sequence_key(context, rest)
        at, n = _alike(key)
        return key[at], context[at], rest[at], n

    for batch in batches:
        for found, owner in keyed_words(batch.column("text")):
            if length == 1:
                found = found[1:][owner[1:] == owner[:-1]]
                held.append((found, found))
            else:
                for _ in range(length - 2):
                    found = sequence_key(found[:-1], found[1:])
                counts = _among(found, shorter)
                counts = counts[:-1] & counts[1:] & (owner[: 1 - length] == owner[length - 1 :])
                held.append((found[:-1][counts], found[1:][counts]))
            size += len(held[-1][0])
            if size > HELD_COUNTS:
                yield out()
                held, size = [], 0
    if size:
        yield out()


def count_sequences(texts: DataFrame, length: int, shorter: np.ndarray, bits: int) -> DataFrame:
    """Occurrences of the sequences of ``length`` words, two or more, seen at least MIN_COUNT times.

    Returns key, context (key of the sequence without its last word), rest (without
    its first word) and n. ``shorter`` is the bitmap of the sequences that are a word
    shorter: one seen too rarely is in no sequence that counts. The first ``bits`` of
    a key tell which sequences are counted together.
    """
    shared = texts.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, context, rest, n in _gathered(batches, length, shared.value):
            key_range, ends = _ranges(key, bits)
            columns = [pa.array(key_range), *(_pack(c, ends) for c in (context, rest, n.astype(np.int32)))]
            yield from _in_parts(pa.RecordBatch.from_arrays(columns, ["range", "context", "rest", "n"]))

    def add(blocks: pa.Table) -> pa.Table:
        context, rest = (_unpack(blocks[c], np.uint64) for c in ("context", "rest"))
        key = sequence_key(context, rest)
        order = np.argsort(key)
        first = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]]))
        n = np.add.reduceat(_unpack(blocks["n"], np.int32)[order].astype(np.int64), first)
        at = order[first[n >= MIN_COUNT]]
        return pa.table({"key": key[at].view(np.int64), "context": context[at].view(np.int64), "rest": rest[at].view(np.int64), "n": n[n >= MIN_COUNT]})

    blocks = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "range long, context binary, rest binary, n binary")
    return blocks.groupBy("range").applyInArrow(add, "key long, context long, rest long, n long")


class SuffixTree(NamedTuple):
    """A fitted tree.

    ``values`` has one row for each sequence that matters: key, n (its
    occurrences), c (the same for a word, null for longer sequences) and change
    (what each occurrence adds to the log10 probability of a text). ``norm`` is the
    logarithm of the base's divisor, ``places`` the bitmap of the keys.
    """

    values: DataFrame
    tokens: int
    norm: float
    places: np.ndarray


def _bitmap(keys: DataFrame) -> np.ndarray:
    """The places that the keys take, 64 to a number."""
    places = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(key, {shift}) & 63 AS int))" for shift in FILTER_SHIFTS)
    rows = (
        keys.select(F.shiftrightunsigned("key", 70 - FILTER_BITS).alias("block"), F.expr(places).alias("bits"))
        .groupBy("block").agg(F.expr("bit_or(bits)").alias("bits"))
        .toArrow()
    )
    places = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    places[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return places


def fit_tree(texts: DataFrame, max_context: int = MAX_CONTEXT) -> SuffixTree:
    """Learn a tree from ``texts`` (text), one context length after the other.

    A length needs only the values of the one before. What a step leaves on disk is
    dropped once no later step reads it, so that it doesn't add up.
    """
    with brief_shuffles(texts.sparkSession), StepTables(texts.sparkSession, "suffix-tree") as steps:
        words, bits = steps.write("words", count_words(texts)), _range_bits(texts)
        tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        norm = float(np.log10(tokens + distinct + 1))
        shorter = words.select("key", "n", (F.log10(F.col("n") + 1) - norm).alias("logp"))
        none = F.lit(None).cast("long").alias("c")
        values = words.select("key", "n", F.col("n").alias("c"), F.lit(0.0).alias("change"))
        places = _bitmap(words.where(F.col("n") >= MIN_COUNT))
        for length in range(2, max_context + 2):
            counted = steps.write(f"counted{length}", count_sequences(texts, length, places, bits))
            # Joined by context last, so that all words after a context are already together.
            seen = counted.join(shorter.select(F.col("key").alias("rest"), F.col("logp").alias("expected")), "rest").join(
                shorter.select(F.col("key").alias("context"), F.col("n").alias("occurs")), "context"
            )
            left = F.log10(PARENT_WEIGHT / (F.col("occurs") + PARENT_WEIGHT))
            own = F.log10((F.col("n") + PARENT_WEIGHT * F.pow(F.lit(10.0), "expected")) / (F.col("occurs") + PARENT_WEIGHT))
            after = Window.partitionBy("context")
            seen = seen.select("*", left.alias("left"), own.alias("own")).select(
                "*", F.sum(F.col("n") * (F.col("own") - F.col("expected"))).over(after).alias("saved"),
                F.sum("n").over(after).alias("followed"), (F.max("key").over(after) == F.col("key")).alias("last"),
            )
            kept = (F.col("saved") + (F.col("occurs") - F.col("followed")) * F.col("left")) / np.log10(2) >= MIN_GAIN_BITS
            # A retained context's own value stands in the last of its rows.
            once = lambda column: F.when(F.col("kept") & F.col("last"), F.col(column)).alias(column)
            found = seen.withColumn("kept", kept).select(
                "key", "n", F.when(F.col("kept"), F.col("own")).otherwise(F.col("expected")).alias("logp"),
                F.when(F.col("kept"), F.col("own") - F.col("expected") - F.col("left")).alias("change"), once("context"), once("occurs"), once("left"),
            )
            shorter = steps.write(f"found{length}", found if length <= max_context else found.where("change is not null").drop("logp"))
            if length <= max_context:
                places = _bitmap(counted)  # its files hold ranges of keys, so that little is left to shuffle
            steps.drop(f"counted{length}")
            values = values.union(shorter.where("change is not null").select("key", "n", none, "change")).union(
                shorter.where("context is not null").select("context", "occurs", none, "left")
            )
        values = values.groupBy("key").agg(F.max("n").alias("n"), F.max("c").alias("c"), F.sum("change").alias("change"))
        values = cut_packed(values, "suffix-tree-values")
        return SuffixTree(values, tokens, norm, _bitmap(values))


class _Held(NamedTuple):
    """Values of the commonest sequences, by ascending key: whether it is a word, and what it adds to the base and to the score."""

    key: np.ndarray
    word: np.ndarray
    base: np.ndarray
    change: np.ndarray


#: Whether a value is a word's, and what it adds to the base and to the score.
_VALUE_COLUMNS = ("c IS NOT NULL AS word", "log10(coalesce(c, 0) + 1) AS base", "change")


def _commonest(values: DataFrame) -> tuple[_Held, DataFrame]:
    """The values that tasks hold, at most HELD_VALUES, and the others."""
    rank = F.floor(F.log2("n") * 8)
    least, held = float("inf"), 0
    for row in sorted(values.groupBy(rank.alias("rank")).count().collect(), reverse=True):
        held += row["count"]
        if held > HELD_VALUES:
            break
        least = row["rank"]
    rows = values.where(rank >= least).selectExpr("key", *_VALUE_COLUMNS).toArrow()
    key = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(key)
    return _Held(key[order], *(rows[c].to_numpy()[order] for c in _Held._fields[1:])), values.where(rank < least)


def score_documents(docs: DataFrame, train: DataFrame, max_context: int = MAX_CONTEXT) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of the texts of ``train`` (text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under add-one word
    frequencies) and score (log10 probability under the suffix tree). A null text
    counts as empty; other columns are ignored; repeated rows are scored each; an
    empty training set leaves the base's uniform prediction. Words and sequences
    are told apart by 64-bit keys.
    """
    tree = fit_tree(train, max_context)
    held, others = _commonest(tree.values)
    shared, bits = docs.sparkSession.sparkContext.broadcast((tree.places, held)), _range_bits(docs)
    sums = {"text": np.int32, "n_known": np.int32, "base": np.float64, "change": np.float64}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, held = shared.value
        chunk, texts, sought, size = TaskContext.get().partitionId() << 32, [], [], 0

        def out() -> pa.RecordBatch:
            """A row with what is known of the texts, then one for each range of keys to look up."""
            doc_id, own = pa.concat_arrays([t[0] for t in texts]), [np.concatenate(c) for c in zip(*(t[1:] for t in texts))]
            text, key = (np.concatenate(c) for c in zip(*sought))
            order = np.argsort(key)
            key_range, ends = _ranges(key[order], bits) if len(key) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
            rows = len(ends)
            first = lambda values: pa.concat_arrays([values, pa.nulls(rows, values.type)])
            return pa.RecordBatch.from_pydict({
                "chunk": np.full(rows + 1, chunk), "range": np.append(chunk % (1 << bits), key_range),
                "doc_id": first(pa.ListArray.from_arrays(pa.array([0, len(doc_id)], pa.int32()), doc_id)), "n_tokens": first(_pack(own[0])),
                "text": pa.concat_arrays([_pack(np.arange(len(doc_id), dtype=np.int32)), _pack(text[order].astype(np.int32), ends)]),
                "n_known": first(_pack(own[1].astype(np.int32))), "base": first(_pack(own[2])), "change": first(_pack(own[3])),
                "key": pa.concat_arrays([pa.nulls(1, pa.binary()), _pack(key[order], ends)]),
            })

        for batch in batches:
            for found, owner in keyed_words(batch.column("text")):
                first, count = owner[0], owner[-1] - owner[0] + 1
                before = sum(len(t[0]) for t in texts)
                n_tokens = np.bincount(owner - first) - 1
                n_known, base, change = np.zeros(count, np.int64), np.zeros(count), np.zeros(count)
                for length in range(1, max_context + 2):
                    # The end before a text is no token of it.
                    inside = owner[1:] == owner[:-1] if length == 1 else owner[: 1 - length] == owner[length - 1 :]
                    if length > 1:
                        found = sequence_key(found[:-1], found[1:])
                    key = found[1:] if length == 1 else found
                    inside &= _among(key, places)
                    key, text = key[inside], (owner[1:] if length == 1 else owner[: 1 - length])[inside] - first
                    order = np.argsort(key)  # sorted keys are found several times faster
                    key, text = key[order], text[order]
                    at = np.searchsorted(held.key, key)
                    hit = np.append(held.key, np.uint64(0))[at] == key
                    hit &= at < len(held.key)
                    sought.append((text[~hit] + before, key[~hit]))
                    size += len(sought[-1][0])
                    at, text = at[hit], text[hit]
                    if length == 1:
                        n_known += np.bincount(text[held.word[at]], minlength=count)
                        base += np.bincount(text, held.base[at], count)
                    change += np.bincount(text, held.change[at], count)
                texts.append((batch.column("doc_id").slice(first, count), n_tokens, n_known, base, change))
                size += count
                if size > HELD_COUNTS:
                    yield from _in_parts(out())
                    chunk, texts, sought, size = chunk + 1, [], [], 0
        if texts:
            yield from _in_parts(out())

    def look_up(blocks: pa.Table, values: pa.Table) -> pa.Table:
        """Pass on what is known of the texts, and add up the values of the sequences sought in each block."""
        known = values["key"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, word, base, change = known[order], *(values[c].to_numpy()[order] for c in ("word", "base", "change"))
        rows = []
        for row in blocks.drop_columns("range").to_pylist():
            sought = row.pop("key")
            if sought is not None and len(known):
                key = np.frombuffer(sought, np.uint64)
                at = np.minimum(np.searchsorted(known, key), len(known) - 1)
                hit = known[at] == key
                text, of = np.unique(np.frombuffer(row["text"], np.int32)[hit], return_inverse=True)
                added = (text, *(np.bincount(of, c[at[hit]], len(text)) for c in (word, base, change)))
                row |= {name: c.astype(dtype).tobytes() for (name, dtype), c in zip(sums.items(), added)}
            if sought is None or len(known):
                rows.append(row)
        return pa.Table.from_pylist(rows, blocks.drop_columns(["range", "key"]).schema)

    def add(blocks: pa.Table) -> pa.Table:
        """One row for each text of a chunk."""
        doc_id = blocks["doc_id"].combine_chunks().flatten()
        text, *added = (_unpack(blocks[name], dtype) for name, dtype in sums.items())
        n_known, base, change = (np.bincount(text, c, len(doc_id)) for c in added)
        return pa.table({"doc_id": doc_id, "n_tokens": _unpack(blocks["n_tokens"], np.int64), "n_known": n_known.astype(np.int64), "base": base, "change": change})

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = "chunk long, doc_id array<long>, n_tokens binary, text binary, n_known binary, base binary, change binary"
    blocks = keyed.mapInArrow(run, known.replace("chunk long", "chunk long, range long") + ", key binary")
    values = others.selectExpr(f"shiftrightunsigned(key, {64 - bits}) AS range", "key", *_VALUE_COLUMNS)
    found = blocks.groupBy("range").cogroup(values.groupBy("range")).applyInArrow(look_up, known)
    base = F.col("base") - F.col("n_tokens") * tree.norm
    return found.groupBy("chunk").applyInArrow(add, "doc_id long, n_tokens long, n_known long, base double, change double").select(
        "doc_id", "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("change")).alias("score")
    )


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole document table; a seventh of it is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 7, 2)
    return score_documents(docs, docs.where(~F.coalesce(held_out, F.lit(False)))).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
