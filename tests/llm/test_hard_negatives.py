import numpy as np
import pytest

from ledgerwatch.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every, k=5):
    """All negatives by comparing whole numbers pair by pair."""
    usable = {}
    for i, v, label, _ in sorted((r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None),
                                 key=lambda r: (r[0], r[2])):
        if all(x is not None and np.isfinite(x) for x in v):
            usable.setdefault(i, (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]))
    out = set()
    for a, (label, q) in usable.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, other) for i, (other, v) in usable.items()
                        if i != a and len(v) == len(q))
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fitting = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("block_rows", [40, 1000])
def test_equals_comparing_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(400):
        v = centres[i % 12] + 0.4 * rng.normal(size=16)
        rows.append((i, [float(x) for x in v / np.linalg.norm(v)], int(rng.integers(0, 4)), "x"))
    rows += [(1000 + i, rows[3][1], i % 2, "tie") for i in range(12)]  # equal scores
    rows += [rows[5], (6, rows[7][1], 9, "same id"), (500, [0.5, 0.5], 1, "short"), (501, [0.4, 0.6], 2, "short")]
    rows += [(510, None, 1, ""), (520, [None] * 16, 1, ""), (530, [float("nan")] * 16, 1, ""), (540, [float("inf")] * 16, 2, ""),
             (550, rows[0][1], None, ""), (None, rows[0][1], 1, ""), (560, [], 1, ""), (570, [0.0] * 16, 1, ""), (580, [1e30] * 16, 1, "")]
    got = hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), anchor_every=10, block_rows=block_rows)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_force([r for r in rows if r[0] != 580], 10)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300


def test_empty_table(spark):
    assert hn.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_keep_every_wanted_row():
    rng = np.random.default_rng(5)
    block = hn.Block(np.arange(500), np.zeros(500, int), rng.integers(-200, 200, (500, 24)))
    for _ in range(20):
        query = rng.integers(-200, 200, 24).astype(float)
        exact = query @ block.columns
        low, high = np.sort(rng.choice(exact, 2, replace=False))
        (rows, scores), = block.first(query, np.ones(500, bool), np.array([low]), np.array([high]), 5)
        want = sorted((-s, i) for i, s in enumerate(exact) if low <= s <= high)[:5]
        assert [(-s, i) for s, i in zip(scores, rows)] == want
