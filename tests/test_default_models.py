"""Ordered logit and default probabilities, checked at their optimum and on data without one."""

import numpy as np
import pytest

from creditlens.operators import ordinal
from creditlens.plans import default_models
from creditlens.plans.common import COMPLETE_CTE, CURRENT_FILINGS_CTE, LATEST_RATINGS_CTE
from creditlens.schema import K_COLUMNS
from tests.conftest import data_root, duck_for

RATIOS = default_models.ORDERED_RATIOS


def test_row_terms_match_finite_differences():
    draw = np.random.default_rng(3)
    x, y = draw.normal(size=(60, 3)), draw.integers(0, 4, 60)
    theta = np.array([0.3, -1.2, 0.8, -1.0, 0.1, 1.4])

    def terms(t):
        return ordinal._row_terms(x, y, t[:3], t[3:])

    index = x @ theta[:3]
    up_to = np.c_[np.zeros(60), 1 / (1 + np.exp(index[:, None] - theta[3:])), np.ones(60)]
    loss, gradient, hessian = terms(theta)
    assert loss == pytest.approx(-np.log(up_to[range(60), y + 1] - up_to[range(60), y]).sum())
    for i, e in enumerate(np.eye(6) * 1e-5):
        assert gradient[i] == pytest.approx((terms(theta + e)[0] - terms(theta - e)[0]) / 2e-5, abs=1e-5)
        assert hessian[i] == pytest.approx((terms(theta + e)[1] - terms(theta - e)[1]) / 2e-5, abs=1e-4)


@pytest.mark.parametrize("root", ["odd", "sf0.01"])
def test_ordered_logit_is_at_its_optimum(spark, root):
    complete = " AND ".join(f"{c} IS NOT NULL" for c in RATIOS)
    rows = duck_for(data_root(root)).execute(
        f"WITH {CURRENT_FILINGS_CTE}, {LATEST_RATINGS_CTE} SELECT {', '.join(RATIOS)}, latest.rating AS rating "
        f"FROM current JOIN latest USING (firm_id, fiscal_year) WHERE {complete}").df()
    x = rows[RATIOS].to_numpy()
    z, y = (x - x.mean(0)) / x.std(0), rows["rating"].to_numpy() - 1
    got = {r.term: r for r in default_models.ordered_logit_job(spark, data_root(root)).collect()}
    assert list(got) == [*RATIOS, "c1", "c2", "c3"]
    theta = np.array([got[t].coefficient for t in got])
    _, gradient, hessian = ordinal._row_terms(z, y, theta[:7], theta[7:])
    assert np.abs(gradient).max() < 1e-5 * len(z)
    assert [r.std_error for r in got.values()] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(hessian))), rel=1e-6)
    shares = default_models.predicted_ratings(spark, data_root(root)).groupBy("actual").sum("row_pct").collect()
    assert [s[1] for s in shares] == pytest.approx([100] * 4)


def test_data_without_a_finite_optimum(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=200)
    noisy = np.digitize(x + draw.normal(size=200), [-1, 0, 1]) + 1

    def fit(rows, columns=("a", "b")):
        table = spark.createDataFrame([tuple(map(float, r[:-1])) + (int(r[-1]),) for r in rows], "a double, b double, y int")
        return ordinal.fit_ordered_logit(table, list(columns), "y", [1, 2, 3, 4])

    b = draw.normal(size=200)
    assert fit(zip(x, b, noisy)) is not None
    assert fit(zip(x, b, np.digitize(x, [-1, 0, 1]) + 1)) is None  # separated by a
    assert fit(zip(x, noisy == 4, noisy)) is None  # b separates only the last class
    assert fit(zip(x, 2 * x + 1, noisy)) is None  # b depends on a
    assert fit(zip(x, b, np.minimum(noisy, 3))) is None  # a class is absent


@pytest.mark.parametrize("root", ["odd", "sf0.01"])
def test_default_model(spark, scratch_dir, root):
    out = f"{scratch_dir}/default-{root}"
    report = {r.split: r for r in default_models.run_default_model(spark, data_root(root), out).collect()}
    rows = spark.read.parquet(f"{out}/scored").toPandas().set_index(["firm_id", "fiscal_year"])
    expected = duck_for(data_root(root)).execute(
        f"""WITH {CURRENT_FILINGS_CTE}, {COMPLETE_CTE} SELECT c.*, EXISTS (SELECT 1 FROM default_events e
            WHERE e.firm_id = c.firm_id AND e.defaulted_at >= make_timestamp(fiscal_year + 1, 7, 1, 0, 0, 0)
            AND e.defaulted_at < make_timestamp(fiscal_year + 2, 7, 1, 0, 0, 0)) AS bad FROM complete c"""
    ).df().set_index(["firm_id", "fiscal_year"]).loc[rows.index]
    assert len(expected) == len(rows) and (expected["bad"] == rows["defaulted"]).all()
    train = (rows["split"] == "train").to_numpy()
    assert (train == (rows.index.get_level_values("fiscal_year") <= 2009)).all()
    bad, pd = rows["defaulted"].to_numpy(float), rows["pd"].to_numpy()
    assert pd[train].sum() == pytest.approx(bad[train].sum(), rel=1e-6)
    assert report["train"].predicted_rate == pytest.approx(report["train"].actual_rate, rel=1e-6)

    # At the optimum the penalty's slope, the weight itself, equals that of the loss.
    model = spark.read.parquet(f"{out}/model").toPandas().set_index("term")
    x = expected[K_COLUMNS].to_numpy()
    z = (x - x[train].mean(0)) / x[train].std(0)
    assert (z[train].T @ (bad - pd)[train]) == pytest.approx(model.loc[K_COLUMNS, "weight"].to_numpy(), abs=1e-4)
    assert pd == pytest.approx(1 / (1 + np.exp(-z @ model.loc[K_COLUMNS, "weight"] - model.loc["intercept", "weight"])), rel=1e-6)


@pytest.mark.parametrize("outcome", [True, False])
def test_default_model_with_one_outcome(spark, outcome):
    rows = spark.createDataFrame([(*map(float, range(20)), outcome)] * 3, ", ".join(f"{c} double" for c in K_COLUMNS) + ", defaulted boolean")
    scored = default_models.score_defaults(rows, default_models._fit_default_model(spark, rows))
    assert {r.pd for r in scored.collect()} == {float(outcome)}
