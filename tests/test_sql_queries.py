"""Every query that has reference SQL beside it must return the same rows.

The SQL constants are named after their query (`ratio_profile` ->
`RATIO_PROFILE_SQL`); they state the result directly in DuckDB over the same
tables.  Each pair runs on the smallest scale, on the odd-rows copy (nulls,
repeated rows and keys), and on sf0.01.
"""

import importlib
import pkgutil

import pytest

import creditlens.plans as plans
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for


def _pairs():
    found = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"creditlens.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return found


@pytest.mark.parametrize("root", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", _pairs())
def test_query_matches_sql(spark, root, query, sql):
    path = data_root(root)
    assert_same_rows(query(spark, path), duck_for(path), sql, rel=1e-7)
