"""The top-k search compared with sorting all scores."""

import random

import pytest

from creditlens.llm import top_matches as search

SCHEMA = "vec_id long, vector array<long>, score int"


def brute_force(vectors, queries, k):
    out = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("size", [3, 200, 10**6, 10**8])
def test_scores_of_any_size(spark, monkeypatch, size):
    monkeypatch.setattr(search, "BLOCK_BYTES", 8 * 5 * 7)  # seven queries a round
    draw = random.Random(size)
    rows = [(i * 3, [draw.randrange(-size, size) for _ in range(5)]) for i in range(400)]
    got = search.top_matches(table(spark, rows), table(spark, rows[::20]), 4).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, rows[::20], 4)


def test_ties_and_odd_rows(spark):
    same = [(i, [1, 2]) for i in range(300)]
    short = [(1000, [5]), (1001, []), (1002, [1, 2, 9])]
    ignored = [(None, [1, 1]), (2000, None), (2001, [1, None])]
    got = search.top_matches(table(spark, same + short + ignored), table(spark, same[:2] + short + ignored), 3).collect()
    assert sorted(map(tuple, got)) == brute_force(same + short, same[:2] + short, 3)


def test_few_rows(spark):
    rows = [(1, [1]), (2, [-4]), (3, [2])]
    got = search.top_matches(table(spark, rows), table(spark, rows[:1]), 5).collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 3, 2), (2, 2, -4)]
    none = table(spark, rows).where("false")
    assert search.top_matches(none, none, 5).count() == 0
    assert search.top_matches(table(spark, rows), none, 5).count() == 0
    with pytest.raises(ValueError):
        search.top_matches(table(spark, [(1, [1 << 40])]), table(spark, rows), 5)
