"""Packing tokenized documents into fixed-length training sequences.

Bounded-space online best fit: every task keeps a fixed number of open
sequences, indexed by a bitset over their free space. A piece goes to the open
sequence with the least free space that still holds it; when too many are open,
the fullest is closed. Each task packs its own partition, so nothing is
gathered anywhere and a lost task packs its rows again with the same result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import read_table

#: Longest sequence in tokens, the id that ends each document, and the number of sequences a task keeps open.
SEQUENCE_TOKENS = 1024
END_ID = 2
OPEN_SEQUENCES = 512
TOKENIZER_FILE = "byte_bpe_50k.json"

#: The split pattern of the byte-level vocabulary.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of white space with the word after it. The tokenizer never joins across the start of such a run.
_CHUNK = re.compile(r"\s*\S+|\s+")
#: White space on which Unicode tables differ; texts with it are encoded in one go.
_RARE_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Most chunks remembered by a worker (about 100 MB).
_REMEMBERED = 600_000

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
)


class Encoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes; repeated chunks are encoded once."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.added}
        self.bpe = tiktoken.Encoding("chunks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[chunk] = ids = np.array(self.bpe.encode_ordinary(chunk), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if _RARE_SPACE.search(text) or any(t in text for t in self.added):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))


_encoders: dict[int, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder for the tokenizer."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer_json)
    return _encoders[key]


class OpenSequences:
    """Open sequences by free space; bit f of ``bits`` is set while one with f free tokens is open."""

    def __init__(self, capacity: int, most_open: int, first_id: int):
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.bits, self.count = 0, 0
        self.by_free: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        here = self.by_free[free]
        sequence = here.pop()
        if not here:
            self.bits &= ~(1 << free)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence id and offset for a piece of ``length`` tokens."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.bits |= 1 << left
            self.count += 1
            if self.count > self.most_open:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.capacity - free


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: one if it fits, else full pieces after a first one with the remainder."""
    if tokens <= capacity:
        return [tokens]
    rest = tokens % capacity
    return [rest] * bool(rest) + [capacity] * (tokens // capacity)


def _pack(tokenizer_json: str, capacity: int, end_id: int, most_open: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        opened = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << 36)
        for batch in batches:
            ids, pieces = batch.column(0), []
            for row, text in enumerate(batch.column(1)):
                tokens = encode(text.as_py() or "") + end
                start = 0
                for piece, length in enumerate(cut_lengths(len(tokens) // 4, capacity)):
                    pieces.append((length, row, piece, start, tokens[4 * start : 4 * (start + length)]))
                    start += length
            pieces.sort(key=lambda p: -p[0])  # longer first within a batch, so that short ones fill the gaps
            for low in range(0, len(pieces), 4096):
                part = pieces[low : low + 4096]
                places = [opened.place(p[0]) for p in part]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array([p[1] for p in part], pa.int64())),
                        pa.array([p[2] for p in part], pa.int32()),
                        pa.array([p[3] for p in part], pa.int64()),
                        pa.array([p[0] for p in part], pa.int64()),
                        pa.array([p[4] for p in part], pa.binary()),
                        pa.array([s for s, _ in places], pa.int64()),
                        pa.array([o for _, o in places], pa.int64()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
                )

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece (from 0), start (tokens of the document
    before it), length, ids (little-endian unsigned 32-bit), sequence_id and
    offset (its place there; sequences have no gaps). Only documents longer than
    ``capacity`` are cut. A null or empty text is its end token alone; repeated
    rows are packed each; null ids stay null; other columns are ignored; an
    empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_pack(tokenizer_json, capacity, end_id, open_sequences), PIECE_SCHEMA)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Packed pieces of ``docs`` with the CRC-32 of their ids in place of the ids."""
    return pack_documents(docs, default_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole document table into 1024-token sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents"))
