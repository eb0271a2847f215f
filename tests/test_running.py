"""Running totals and ranks inside groups, one of them far larger than a partition."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditlens.operators.running import running_totals
from creditlens.plans.discrimination import separation, standings


def test_running_totals_carry_over_partitions(spark):
    draw = random.Random(4)
    rows = [(None if g == 3 else g, i, draw.choice([None, 1, 5])) for g, n in ((1, 5000), (2, 3), (3, 400), (4, 1)) for i in range(n)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "g int, i int, x int")
    with_parts = running_totals(table, ["g"], [F.col("i").desc()], {"total": "x"}).collect()
    expected, sums = {}, {}
    for g, i, x in sorted(rows, key=lambda r: -r[1]):
        expected[g, i] = sums[g] = sums.get(g, 0) + (x or 0)
    assert {(r.g, r.i): r.total for r in with_parts} == expected and len(with_parts) == len(rows)
    assert running_totals(table.where("false"), ["g"], ["i"], {"total": "x"}).count() == 0


def test_separation_counts_every_pair(spark):
    draw = random.Random(6)
    rows = [("a", float(draw.randrange(-5, 6)), draw.random() < 0.3) for _ in range(300)]
    rows += [("b", v ** 3, d) for _, v, d in rows] + [("c", 1.0, False), ("c", 2.0, False)]
    got = {r.measure: r for r in separation(spark.createDataFrame(rows, "measure string, value double, defaulted boolean")).collect()}
    good, bad = ([v for m, v, d in rows if m == "a" and d is flag] for flag in (False, True))
    pairs = [(g > b) + (g == b) / 2 for g in good for b in bad]
    share = [abs(sum(g <= t for g in good) / len(good) - sum(b <= t for b in bad) / len(bad)) for t in good + bad]
    for m in "ab":  # a strictly increasing transformation changes nothing
        assert (got[m].auc, got[m].ks) == pytest.approx((sum(pairs) / len(pairs), max(share)))
    assert (got["c"].firm_years, got["c"].defaults, got["c"].auc, got["c"].ks) == (2, 0, None, None)


def test_standings_in_one_very_large_group(spark):
    sizes = {1: 4000, 2: 5, 3: 1}
    rows = [(g, bool(g % 2), i, float(i // 2)) for g, n in sizes.items() for i in range(n)]
    out = standings(spark.createDataFrame(rows, "g int, up boolean, i int, value double"), ["g"], "up").collect()
    assert len(out) == len(rows) and [r.standing for r in out if r.g == 3] == [None]
    for g in (1, 2):
        own = sorted((r.standing for r in out if r.g == g), reverse=True)
        assert sum(own) / len(own) == pytest.approx(0.5) and own[0] <= 1 and own[-1] >= 0
    best = max((r for r in out if r.g == 2), key=lambda r: r.standing)
    assert best.value == 0 and best.standing == pytest.approx(3.5 / 4)


@pytest.mark.parametrize("max_rows", [7, 100_000])
def test_standings_equal_a_count_of_all_pairs(spark, max_rows):
    draw = random.Random(8)
    rows = [(g, g == "a", draw.choice([None, 0.0, -0.0, 1.0, float(draw.randrange(40)), math.nan, -math.inf]))
            for g, n in (("a", 150), ("b", 60), ("c", 1), (None, 5)) for _ in range(n)]
    rows += rows[:20]  # repeated rows are peers of each other
    expected = []
    for g, up, v in rows:
        if g is None or v is None:
            continue
        key = [math.inf if math.isnan(x) else x for h, _, x in rows if h == g and x is not None]  # NaN is the largest value
        own = math.inf if math.isnan(v) else v
        worse = sum(x < own if up else x > own for x in key) + (key.count(own) - 1) / 2
        expected.append((g, str(v), len(key) - 1, worse / (len(key) - 1) if len(key) > 1 else None))
    out = standings(spark.createDataFrame(rows, "g string, up boolean, value double").repartition(3), ["g"], "up", max_rows)
    assert out.columns == ["g", "up", "value", "peers", "standing"]
    assert Counter((r.g, str(r.value), r.peers, r.standing) for r in out.collect()) == Counter(expected)


def test_standings_shuffle_the_rows_once(spark):
    values = spark.createDataFrame([(i % 3, True, float(i)) for i in range(30)], "g int, up boolean, value double")
    plan = standings(values, ["g"], "up")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("FileScan") == 1
