import random
import re
from collections import Counter

from ledgerwatch.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase int"


def brute_force(rows, least, top):
    """Counts every phrase of every piece in plain Python."""
    counts = {}
    for _, text, lang, *_ in rows:
        here = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            here.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if any(len(q) > len(p) and p in (q[:-1], q[1:]) and c >= least and 100 * c >= 50 * a for q, c in f.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, r, p.decode(), -a, left, right, n, -s) for r, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def sample(seed=1, docs=300):
    rnd = random.Random(seed)
    words = ["a", "B", "ice", "Cream", "é", "É", "New", "york", "city", " ", "x y", "\U0001f600", "'s"]
    rows = []
    for i in range(docs):
        text = ""
        for _ in range(rnd.randint(0, 60)):
            text += rnd.choice(["new York city", "ice cream", *words]) + rnd.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x0b"])
        rows.append((i, text, rnd.choice(["en", "fr", None]), 1, 2))
    return rows + [rows[0]] * 5 + [(1000, None, "en", 1, 1), (1001, "", "de", 1, 1), (1002, "one two " * 50_000, "en", 1, 1)]


def test_equals_counting_every_phrase(spark):
    rows = sample()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = collocations.mine_collocations(docs, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_force(rows, 10, 40)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 60


def test_a_full_bitmap_changes_nothing(spark):
    """With one block of bits nearly every phrase is counted; the exact counts still decide."""
    rows = sample(2)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = collocations.mine_collocations(docs, min_count=7, shards=4, bits=32768)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 7, 2000)


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
