"""Finding credentials in every version of every text, scanning each distinct content once.

The ledger is addressed by content: a text's SHA-256 names its blob, and a blob
is scanned once per rule version. Findings join back to every path (document)
that holds the blob. All work is done by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import cut
from ledgerwatch.sources.tables import read_table

@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: ``pattern`` finds it; a match counts if ``check`` (all of it) also matches."""

    kind: str
    pattern: str
    check: str
    base: bool = True


#: Assigned credentials, access keys and long hexadecimal strings, in the order in which kinds are listed,
#: then signed web tokens and private-key headers.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""(?s)^[A-Za-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", "^."),
    SecretRule("hex", "[0-9a-f]{24,}", "^."),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", "^.", base=False),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", "^.", base=False),
)
RULE_VERSION = "1"


def rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of a rule's matches in ``text``, in code points: what lies between matches gives their places."""
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit")
    )
    kind = "struct<start:int,kind_order:int,kind:string,end:int,base:boolean>"

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["hit"])
        span = F.struct(
            start.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"),
            end.alias("end"), F.lit(rule.base).alias("base"),
        ).cast(kind)
        kept = F.when(pair["hit"].rlike(rule.check), F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), kept.alias("spans"))

    none = F.array().cast(f"array<{kind}>")
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan_unseen(
    docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = SECRET_RULES, rule_version: str = RULE_VERSION
) -> DataFrame:
    """New ledger rows: each text of ``docs`` whose (content, rule version) is not in ``ledger``, scanned once."""
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    if ledger is not None:
        seen = ledger.where(F.col("rule_version") == rule_version).select("blob").distinct()
        texts = texts.join(seen, "blob", "left_anti")
    spans = F.array_sort(F.concat(*(rule_spans(F.col("text"), rule, i) for i, rule in enumerate(rules))))
    return texts.dropDuplicates(["blob"]).select("blob", F.lit(rule_version).alias("rule_version"), spans.alias("spans"))


def find_secrets(docs: DataFrame, ledger: DataFrame, rule_version: str = RULE_VERSION) -> DataFrame:
    """Findings of every document: doc_id and the spans that the ledger holds for its content.

    Spans are sorted by start, then by the order of the rules; a document
    without findings has an empty array. A null text counts as empty. Repeated
    rows are returned each, other columns are ignored.
    """
    found = ledger.where((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).select("blob", "spans")
    paths = docs.select("doc_id", F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("blob"))
    return paths.join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")
    )


def secret_findings(docs: DataFrame) -> DataFrame:
    """Counts per kind and all spans of every document, from a ledger that starts empty."""
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs, cut(scan_unseen(docs))).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text of the document table."""
    return secret_findings(read_table(spark, data_dir, "documents"))
