import os
import uuid

import pytest

from ledgerwatch.llm import token_counts
from ledgerwatch.session import work_folder

SCHEMA = "doc_id long, text string, n_tokens string, digest int"
PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
TEXTS = ["Two  words", "", None, " ", "naïve ½ \U0001f600 ▁x", "<s>tag</s>\t\n", "a" * 300_000, "word " * 30_000]


@pytest.fixture(scope="module")
def tokenizer():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=PATH)


def test_counts_equal_encoding_each_text(spark, tokenizer):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(i, "copy", "x", 1) for i in range(100, 400)] + [(None, "copy", "", 2)]
    got = token_counts.count_tokens(spark.createDataFrame(rows + rows[:3], SCHEMA), PATH, work_folder(spark, "counts"))
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    want = []
    for i, text, *_ in rows + rows[:3]:
        n = len(tokenizer.encode(text or ""))
        want.append((i, len((text or "").encode()), n, n > 4096))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_only_new_contents_are_encoded(spark):
    cache = work_folder(spark, "counts")
    first = spark.createDataFrame([(1, "one two", "", 0), (2, "one two", "", 0), (3, "three", "", 0)], SCHEMA)
    later = spark.createDataFrame([(4, "three", "", 0), (5, f"new {uuid.uuid4()}", "", 0)], SCHEMA)
    token_counts.count_tokens(first, PATH, cache).collect()
    held = spark.read.parquet(cache)
    assert held.count() == 2
    # A count that encoding would not give shows that the cache answers.
    held.selectExpr("digest", "n_tokens + 100 AS n_tokens", "tokenizer").write.partitionBy("tokenizer").parquet(cache + "-changed")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(later, PATH, cache + "-changed").collect()}
    assert got[4] > 100 and got[5] < 100
    assert spark.read.parquet(cache + "-changed").count() == 3


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), PATH, work_folder(spark, "counts")).count() == 0
