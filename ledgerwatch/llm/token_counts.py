"""Token counts of documents, through a cache that every later run can use.

The cache is a table of content digests and their counts, in one folder for each
tokenizer version. A run computes the digests of its texts, encodes each content
that the cache lacks once, appends those counts, and gives every document the
count of its digest.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import cut, look_up
from ledgerwatch.session import work_folder
from ledgerwatch.sources.sinks import table_exists
from ledgerwatch.sources.tables import read_table

#: Documents with more tokens are over the limit.
TOKEN_LIMIT = 4096
TOKENIZER_FILE = "piece_bpe_32k.model"

_COUNTS = "digest binary, n_tokens long"


def tokenizer_version(model: bytes) -> str:
    """Digest of the tokenizer's file: another vocabulary never reuses these counts."""
    return hashlib.sha256(model).hexdigest()


def _encode(model: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        tokenizer = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            counts = [len(tokenizer.encode(text.as_py())) for text in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every text of ``docs`` (doc_id, text), as the sentencepiece model counts them.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit, a row for each row
    of ``docs``. ``cache`` is the folder of the count table, made if it doesn't
    exist. Contents are equal when their bytes are; a null text counts as an
    empty one, with no tokens. Null ids stay null; other columns are ignored; an
    empty table gives no rows. Runs may share the cache at the same time: a
    content that two of them append has equal counts, and one is used.
    """
    with open(tokenizer_path, "rb") as f:
        model = f.read()
    spark = docs.sparkSession
    table = f"{cache}/tokenizer={tokenizer_version(model)}"
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("content"))
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    digests = cut(texts.select("doc_id", digest, F.octet_length("content").cast("long").alias("n_bytes")))
    misses = texts.select(digest, "content").groupBy("digest").agg(F.first("content").alias("content"))
    if table_exists(spark, table):
        misses = misses.join(spark.read.schema(_COUNTS).parquet(table), "digest", "left_anti")
    misses.mapInArrow(_encode(model), _COUNTS).write.mode("append").parquet(table)
    counts = spark.read.schema(_COUNTS).parquet(table).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return look_up(digests, counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit")
    )


def count_corpus(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Token counts of the whole document table, with a new cache unless one is given."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), path, cache or work_folder(spark, "token-counts"))
