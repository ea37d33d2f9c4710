import functools
import math
import os
import random
from collections import Counter

from ledgerwatch.llm import language_model


def test_base_equals_brute_force_and_contexts_help(spark):
    draw = random.Random(3)
    phrases = [[f"p{i}w{j}" for j in range(6)] for i in range(30)]
    text = lambda: " ".join(w for _ in range(40) for w in draw.choice(phrases))
    train = [text() for _ in range(200)] + [None, "", "same \x0b SAME", "same same"]
    test = [text() for _ in range(40)] + [None, "", "É unseen word", "same", "same"]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(test)], "doc_id long, text string, base double")
    rows = {r.doc_id: r for r in language_model.score_documents(docs, spark.createDataFrame([(t,) for t in train], "text string")).collect()}
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    c = Counter(w for t in train for w in tokens(t))
    n, v = sum(c.values()), len(c)
    for i, t in enumerate(test):
        assert rows[i].n_tokens == len(tokens(t)) and rows[i].train_tokens == n
        assert rows[i].n_known == sum(c[w] > 0 for w in tokens(t))
        assert math.isclose(rows[i].base_score, sum(math.log10((c[w] + 1) / (n + v + 1)) for w in tokens(t)), abs_tol=1e-9)
        assert rows[i].score <= 0
    # Five of six words follow from the one before, so the tree needs far fewer digits on texts it has not seen.
    assert sum(rows[i].score for i in range(40)) > 0.5 * sum(rows[i].base_score for i in range(40))


def brute_force_score(text, train, context, weight, gain_bits):
    """log10 probability of a text under a suffix tree kept in dictionaries."""
    padded = lambda t: (None, *(t or "").encode().lower().split(), None)
    counts = Counter(ws[i : i + k] for ws in map(padded, train) for k in range(1, context + 2) for i in range(k == 1, len(ws) - k + 1))
    base = sum(c for s, c in counts.items() if len(s) == 1) + sum(len(s) == 1 for s in counts) + 1
    followers = {}
    for s, c in counts.items():
        if len(s) > 1 and c > 1:
            followers.setdefault(s[:-1], {})[s[-1]] = c

    @functools.cache
    def kept(before):
        own, occurs = followers.get(before, {}), counts[before]
        saved = 0.0
        for word, n in own.items():
            parent = probability(before[1:], word)
            saved += n * math.log2((n + weight * parent) / (occurs + weight) / parent)
        return bool(own) and saved + (occurs - sum(own.values())) * math.log2(weight / (occurs + weight)) >= gain_bits

    def probability(before, word):
        if not before:
            return (counts[(word,)] + 1) / base
        parent = probability(before[1:], word)
        if not kept(before):
            return parent
        return (followers[before].get(word, 0) + weight * parent) / (counts[before] + weight)

    words = padded(text)
    return sum(math.log10(probability(words[max(0, i - context) : i], words[i])) for i in range(1, len(words)))


def test_scores_equal_a_brute_force_tree(spark):
    draw = random.Random(8)
    text = lambda: " ".join(draw.choice(["a b c d", "a b c e", "x b c d", "y b e", "d d d", "a", "c"]) for _ in range(draw.randrange(12)))
    train = [text() for _ in range(120)] + ["b a", None]
    test = [text() for _ in range(60)] + ["a b unseen c d", "b", "", None, "a b c d " * 20_000]
    docs = spark.createDataFrame(list(enumerate(test)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_documents(docs, spark.createDataFrame([(t,) for t in train], "text string")).collect()}
    for i, t in enumerate(test):
        want = brute_force_score(t, train, language_model.MAX_CONTEXT, language_model.PARENT_WEIGHT, language_model.MIN_GAIN_BITS)
        assert math.isclose(found[i], want, rel_tol=1e-9, abs_tol=1e-9), t


def test_values_that_tasks_do_not_hold_are_joined(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_VALUES", 3)
    train = ["a b c d", "a b c e", "x b c d"] * 30 + ["rare", None]
    test = ["a b c d", "x b c e unseen", "rare rare", "", None]
    docs = spark.createDataFrame(list(enumerate(test)), "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_documents(docs, spark.createDataFrame([(t,) for t in train], "text string")).collect()}
    assert [(found[i].n_tokens, found[i].n_known) for i in range(5)] == [(5, 5), (6, 5), (3, 3), (1, 1), (1, 1)]
    for i, t in enumerate(test):
        want = brute_force_score(t, train, language_model.MAX_CONTEXT, language_model.PARENT_WEIGHT, language_model.MIN_GAIN_BITS)
        assert math.isclose(found[i].score, want, rel_tol=1e-9, abs_tol=1e-9), t


def test_fitting_leaves_no_counts_on_disk(spark):
    """Counts of all sequences take several times the space of the texts, so they go as soon as they are used."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disk.getAllFiles()) if f.getName().startswith("shuffle_")}
    texts = spark.createDataFrame([(" ".join(f"w{i * j % 997}" for j in range(200)),) for i in range(300)], "text string")
    before = shuffled()
    tree = language_model.fit_tree(texts)
    assert tree.tokens == 300 * 201 and not shuffled() - before


def test_the_tree_grows_with_the_corpus(spark):
    def contexts(n):
        phrases = [" ".join(f"p{i}w{j}" for j in range(5)) for i in range(n)]
        texts = spark.createDataFrame([(p,) for p in phrases for _ in range(12)], "text string")
        return language_model.fit_tree(texts).values.where("change != 0").count()

    assert contexts(400) >= 3.5 * contexts(100) > 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = docs.limit(0)
    row = language_model.score_documents(docs, none).first()
    assert (row.n_known, row.train_tokens, row.score) == (0, 0, 0.0)
    assert language_model.score_documents(none, docs).count() == 0


def test_a_stored_tree_takes_few_bytes_a_value(spark):
    texts = spark.range(200).selectExpr("concat_ws(' ', transform(sequence(0, 999), i -> concat('w', id * 1000 + i))) AS text")
    values = language_model.fit_tree(texts).values
    files = [f.removeprefix("file://") for f in values.inputFiles()]
    assert files and sum(map(os.path.getsize, files)) < 20 * values.count()


def test_sequences_travel_in_blocks(spark, monkeypatch):
    """A row for every sequence of every text would cost more than the work on them."""
    monkeypatch.setattr(language_model, "HELD_VALUES", 10)
    texts = spark.range(0, 400, 1, 2).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(0, 499), i -> concat('w', (id * i) % 997))) AS text")
    scored = language_model.score_documents(texts, texts)
    assert scored.count() == 400
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "SortMergeJoin" not in plan
