"""Blocking and allowing pages by URL.

Listed rules decide first: the longest (host, path) rule that fits wins. For
other URLs, token combinations that FP-growth finds over-represented among
labelled bad pages decide. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import cut, lower_ascii
from ledgerwatch.sources.tables import read_table

#: Rules as (verdict, host, path prefix). A rule fits its host and all subdomains.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

#: A mined combination must cover this many labelled pages, in tables of any size, and be bad with this confidence.
MIN_PAGES = 20
MIN_CONFIDENCE = 0.8
BAD = "label=bad"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of a URL: host labels and path segments, each marked with its part; numbers become one token."""
    number = lambda w: F.regexp_replace(w, "[0-9]+", "0")
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda w: F.concat(F.lit("host:"), number(w))),
        F.transform(F.split(path, r"[/._-]+"), lambda w: F.concat(F.lit("path:"), number(w))),
    )
    return F.array_distinct(F.filter(parts, lambda w: ~w.isin("host:", "path:")))


def mine_block_rules(
    labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that mark bad pages: (rule_id, tokens), from ``labelled`` (tokens, bad).

    A combination is kept if its support and confidence reach the limits and no
    part of it is a rule already. Rows without tokens or label are left out.
    """
    items = labelled.where("bad is not null and size(tokens) > 0").select(
        F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items")
    )
    support = min(1.0, min_pages / max(items.count(), 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.array_contains("consequent", BAD)).select(
        F.array_sort("antecedent").alias("tokens")
    ).withColumn("rule_id", F.xxhash64("tokens"))
    rules = cut(rules)
    wider = rules_held(rules.withColumnRenamed("rule_id", "wider_id"), rules, "wider_id").where("wider_id <> rule_id")
    return rules.join(wider.select(F.col("wider_id").alias("rule_id")), "rule_id", "left_anti").select("rule_id", "tokens")


def rules_held(rows: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """(key, rule_id) for ``rows`` (key, tokens) that hold all tokens of a rule, by an inverted index from token to rule."""
    index = rules.select("rule_id", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    return (
        rows.select(key, F.explode("tokens").alias("token")).distinct()
        .join(index, "token")
        .groupBy(key, "rule_id", "needed").count()
        .where("count = needed")
        .select(key, "rule_id")
    )


def listed_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest listed rule that fits, and its verdict; both null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule_host, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        rule = F.when(fits, F.lit(rule_host + prefix)).otherwise(rule)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: tuple[tuple[str, str, str], ...] = URL_RULES,
    min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Verdict for each page: page_id, host, path, rule, verdict.

    ``labels`` (page_id, bad) teaches the mined rules. A null url, or one
    without ``://``, has an empty host and path and is allowed. Repeated rows are
    returned each. Rows with a null page_id get only listed rules.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    parts = parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("listed"))
    tokens = parts.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    mined = mine_block_rules(tokens.join(labels.select("page_id", "bad"), "page_id"), min_pages, min_confidence)
    blocked = rules_held(tokens.where("listed is null"), mined, "page_id").select("page_id").distinct()
    return parts.join(blocked.withColumn("mined", F.lit("block")), "page_id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict")
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page; a page is labelled bad where the document of the same id has low quality."""
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return judge_urls(read_table(spark, data_dir, "pages"), labels)
