import random

from ledgerwatch.llm import line_dedup


def test_patience_matches_are_common_and_rise():
    draw = random.Random(6)
    for _ in range(300):
        a = [draw.randrange(12) for _ in range(draw.randrange(15))]
        b = a[:]
        for _ in range(draw.randrange(5)):
            b[draw.randrange(len(b) + 1) : draw.randrange(len(b) + 1)] = [draw.randrange(20)]
        found = line_dedup.patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:]))
    assert line_dedup.patience_matches([1, 2, 3, 4], [9, 2, 3, 8]) == [(1, 1), (2, 2)]
    assert line_dedup.patience_matches([1, 5, 5, 2], [1, 5, 5, 2]) == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_moved_and_doubled_passages_go():
    p, q = [1, 2, 3], [4, 5, 6]
    words = lambda lines: [20 if x < 10 else 5 for x in lines]
    gone = lambda a, b: [b[k] for k in line_dedup.repeated_places(a, b, words(b), 50)]
    assert gone([10, *p, 11, *p, 12], [20, *p, 21]) == p
    assert gone([10, *p, 11], [20, *p, 21, *p, 22]) == p + p
    assert gone([10, *p, 11, *q, 12], [20, *q, 21, *p, 22]) == q + p
    assert gone([10, 1, 2, 11, 3], [1, 2, 3]) == []


def test_no_common_block_is_left():
    draw = random.Random(8)
    for _ in range(500):
        a, b = ([draw.randrange(5) for _ in range(draw.randrange(14))] for _ in range(2))
        words = [x for x in b]  # line x has x words
        gone = set(line_dedup.repeated_places(a, b, words, 7))
        common = [
            set(range(j, j + n)) for n in range(1, len(b) + 1) for j in range(len(b) - n + 1)
            if sum(words[j : j + n]) >= 7 and any(a[i : i + n] == b[j : j + n] for i in range(len(a) - n + 1))
        ]
        assert all(block & gone for block in common)
        assert gone <= set().union(*common)


def test_shared_passages_stay_once(spark):
    draw = random.Random(7)
    line = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    passage, two, footer = line(60), [line(30), line(25)], line(8)
    own = {i: [line(12) for _ in range(6)] for i in range(60)}
    texts = {}
    for i, lines in own.items():
        lines = lines[:3] + ([passage] if i % 3 == 0 else []) + ([*two] if i % 4 == 1 else []) + lines[3:] + [footer]
        texts[i] = "\n".join(lines)
    docs = [(i, t, "x") for i, t in texts.items()]
    docs += [(100, texts[7], "x"), (101, None, "x"), (102, "", "x"), (None, passage, "x"), (103, "  " + passage + " ", "x"), (5, texts[5], "x")]
    rows = line_dedup.without_repeats(spark.createDataFrame(docs, "doc_id long, text string, places string")).collect()
    assert len(rows) == len(docs) and all(r.places == "x" for r in rows)
    by_id = {r.doc_id: r.text for r in rows}
    for i, lines in own.items():
        gone = [passage] * (i % 3 == 0 and i != 0) + two * (i % 4 == 1 and i != 1)
        assert by_id[i] == "\n".join(x for x in texts[i].split("\n") if x not in gone), i
    assert (by_id[100], by_id[101], by_id[102], by_id[None], by_id[103]) == ("", None, "", passage, "")


def test_passage_of_lines_that_are_common_alone(spark):
    lines = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(3)]
    texts = [*(f"own {i}\n{x}" for i, x in enumerate(lines)), *("\n".join([f"own {i}", *lines, f"end {i}"]) for i in (3, 4, 5))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeats(docs).collect()}
    assert found == dict(enumerate([*texts[:4], "own 4\nend 4", "own 5\nend 5"]))


def test_empty_table(spark):
    assert line_dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
