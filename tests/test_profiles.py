"""Sketch-based profiles against exact counts computed in DuckDB."""

import pytest
from pyspark.sql.types import DoubleType, FloatType

from creditlens.plans.profiling import approx_distinct_counts
from creditlens.sources.tables import Tables
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("root", ["sf0.001", "odd", "sf0.01"])
def test_approx_distinct_counts_within_five_percent(spark, root):
    path = data_root(root)
    schema = Tables(spark, path).ratio_filings.schema
    con = duck_for(path)
    exact = {}
    for f in schema.fields:
        c = f'"{f.name}"'
        value = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if isinstance(
            f.dataType, (DoubleType, FloatType)) else c
        exact[f.name] = con.execute(f"SELECT count(DISTINCT {value}) FROM ratio_filings").fetchone()[0]
    got = {r["column"]: r for r in approx_distinct_counts(spark, path).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        est = got[name]["approx_distinct"]
        assert abs(est - n) <= 0.05 * n, f"{name}: {est} vs exact {n}"
        if abs(n - 10) > 0.5:
            assert got[name]["low_cardinality"] == (n <= 10), name
