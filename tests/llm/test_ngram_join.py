import random
import tracemalloc

import numpy as np

from ledgerwatch.llm import ngram_join


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(docs):
    sets = {d: shingles(t) for d, t in docs}
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, s in sets.items():
        for b, t in sets.items():
            if a < b and s and t and 100 * len(s & t) >= 80 * len(s | t):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def test_equals_brute_force(spark):
    draw = random.Random(8)
    word = lambda: f"W{draw.randrange(5000)}"
    passage = [word() for _ in range(40)]
    docs = []
    for _ in range(60):
        base = [word() for _ in range(draw.randrange(3, 150))]
        if draw.random() < 0.4:
            base += passage  # a passage that most of the short texts consist of
        for _ in range(draw.choice([1, 1, 2, 8])):
            text = base[:]
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = word()
            docs.append((len(docs), " ".join(text)))
    docs += [(900, None), (901, ""), (902, "a b"), (903, "A  b\n"), (904, "b a"), (905, " \t "), (906, "é b")]
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, name string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(frame).collect()}
    assert found == components(docs)
    kept = {r.doc_id for r in ngram_join.one_of_each(frame).collect()}
    assert kept == {d for d, (_, c) in found.items() if d == c}


def test_probe_equals_set_overlap():
    draw = np.random.default_rng(9)
    own = np.unique(draw.integers(0, 400, 300))
    others = []
    for _ in range(200):
        keep = own[draw.random(len(own)) < draw.uniform(0.7, 1)]
        others.append(np.unique(np.r_[keep, draw.integers(400, 900, draw.integers(0, 60))]))
    want = [100 * len(np.intersect1d(own, o)) >= 80 * len(np.union1d(own, o)) for o in others]
    assert ngram_join.probe(own, others, 80).tolist() == want and any(want) and not all(want)


def test_empty_table(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_remembered_words_take_little_memory():
    tracemalloc.start()
    hashes = ngram_join.WordHashes()
    for i in range(0, 700_000, 1000):
        ngram_join.shingle_set(" ".join(f"word{j}" for j in range(i, i + 1000)), hashes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
