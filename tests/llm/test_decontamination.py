import random
import re

from ledgerwatch.llm import decontamination


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_equals_exact_containment(spark):
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(draw.randrange(15, 60)))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "only three words"), (43, items[0][1])]
    docs = []
    for d in range(300):
        text = [word() for _ in range(draw.randrange(5, 900))]
        for _ in range(draw.randrange(3)):
            passage = (items[draw.randrange(40)][1]).split()
            for _ in range(draw.randrange(4)):
                passage[draw.randrange(len(passage))] = word()
            at = draw.randrange(len(text))
            text[at:at] = passage
        docs.append((d, ", ".join(text).upper(), "x"))
    docs += [(300, None, "x"), (301, "", "x"), (302, "Only three words!", "x"), (303, "… !", "x")]
    want = {}
    for d, text, _ in docs:
        for i, item in items:
            a, b = shingles(text), shingles(item)
            if b and len(a & b) / len(b) >= 0.8:
                want[d, i] = len(a & b)
    found = decontamination.contained_items(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id): r.n_shared for r in found.collect()} == want and len(want) > 50


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contained_items(docs, items).count() == 0
    assert decontamination.without_items(docs, items).count() == 1
    assert decontamination.without_items(docs.limit(0), items).count() == 0
