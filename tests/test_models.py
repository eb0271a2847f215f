"""Properties of the fitted models on the sf0.01 tables (no closed-form answer)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators.classify import fit_logit
from creditlens.plans import classifiers, factor_models, ratings, samples
from creditlens.plans.common import complete_current
from creditlens.schema import K_COLUMNS
from tests.conftest import data_root

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return data_root(ROOT)


def test_spectrum_sums_to_p_and_rules(spark, root):
    rows = factor_models.pca_spectrum(spark, root).orderBy("component").collect()
    w = [r["eigenvalue"] for r in rows]
    assert sum(w) == pytest.approx(20.0) and w == sorted(w, reverse=True)
    assert rows[-1]["cumulative_share"] == pytest.approx(1.0)
    assert rows[0]["kaiser"]


def test_component_scores_have_eigenvalue_variance(spark, root):
    pcs = factor_models.pca_component_scores(spark, root).toPandas()
    w = [r["eigenvalue"] for r in factor_models.pca_spectrum(spark, root).orderBy("component").collect()]
    assert pcs["pc1"].mean() == pytest.approx(0.0, abs=1e-9)
    assert pcs["pc1"].var(ddof=0) == pytest.approx(w[0], rel=1e-9)
    assert pcs["pc2"].var(ddof=0) == pytest.approx(w[1], rel=1e-9)
    assert np.corrcoef(pcs["pc1"], pcs["pc2"])[0, 1] == pytest.approx(0.0, abs=1e-9)


def test_varimax_keeps_communalities_and_variance(spark, root):
    vm = factor_models.varimax_loadings(spark, root).toPandas()
    comm = {r["column"]: r["communality"] for r in factor_models.communalities(spark, root).collect()}
    h2 = vm.assign(sq=vm["loading"] ** 2).groupby("column")["sq"].sum()
    for c in K_COLUMNS:
        assert h2[c] == pytest.approx(comm[c], rel=1e-9)
    tab = factor_models.factor_variance_table(spark, root).toPandas()
    totals = tab.groupby("rotation")["ss_loadings"].sum()
    assert totals["none"] == pytest.approx(totals["varimax"])


def test_factor_scores_match_weights(spark, root):
    fs = factor_models.factor_scores(spark, root).toPandas()
    assert fs.groupby("factor")["score"].mean().abs().max() < 1e-9


def test_minres_uniqueness_bounds(spark, root):
    mr = factor_models.minres_communalities(spark, root).toPandas()
    assert mr["uniqueness"].between(0.005 - 1e-12, 1.0 + 1e-12).all()


def test_parallel_analysis_noise_near_marchenko_pastur(spark, root):
    pa = factor_models.parallel_analysis(spark, root, reps=100).orderBy("component").collect()
    # The noise has one row per complete firm-year; its largest correlation eigenvalue
    # sits near the Marchenko-Pastur edge (1 + sqrt(p / n))^2.
    n = complete_current(spark, root).count()
    edge = (1 + np.sqrt(len(K_COLUMNS) / n)) ** 2
    first = pa[0]
    assert 1.0 < first["noise_q95"] < 1.5
    assert 0.95 * edge < first["noise_q95"] < 1.15 * edge
    assert all(r["m"] == pa[0]["m"] for r in pa)


def test_kmeans_is_a_lloyd_fixed_point(spark, root):
    rows, _ = ratings.standardized_complete(spark, root)
    rated, model = ratings.fit_ratings(rows)
    pdf = rated.select(*ratings.Z_COLUMNS, "rating", "distance", "avg_z").toPandas()
    z = pdf[ratings.Z_COLUMNS].to_numpy()
    means = np.vstack([z[pdf["rating"] == k].mean(0) for k in range(1, 5)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    assert (d.argmin(1) + 1 == pdf["rating"].to_numpy()).all()
    assert np.sqrt(d[np.arange(len(z)), pdf["rating"] - 1]) == pytest.approx(pdf["distance"].to_numpy())
    inertia = d[np.arange(len(z)), pdf["rating"] - 1].sum()
    assert inertia == pytest.approx(model.inertia, rel=1e-9)
    m = pdf.groupby("rating")["avg_z"].mean()
    assert list(m.sort_index()) == sorted(m, reverse=True)


def test_holdout_split_exact_quotas(spark, root):
    split = samples.holdout_split(spark, root).toPandas()
    n = len(split)
    hold = split[split["split"] == "holdout"]
    assert len(hold) == -(-n // 5)
    for k, g in split.groupby("rating"):
        assert abs(len(hold[hold["rating"] == k]) - 0.2 * len(g)) < 1.0


def test_logit_penalized_gradient_vanishes(spark, root):
    rows, _ = classifiers.standardized_labelled(spark, root)
    model = fit_logit(rows, K_COLUMNS, "rating")
    pdf = rows.select(*K_COLUMNS, "rating").toPandas()
    x = pdf[K_COLUMNS].to_numpy()
    y = np.array([model.labels.index(v) for v in pdf["rating"]])
    s = x @ model.coef.T + model.const
    p = np.exp(s - s.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    onehot = np.eye(len(model.labels))[y]
    grad = (p - onehot).T @ x + model.coef
    assert np.abs(grad).max() < 1e-4
    assert np.abs((p - onehot).sum(0)).max() < 1e-4
    assert abs(model.const.sum()) < 1e-9


def test_lda_predictions_survive_rescaling(spark, root):
    rows = classifiers.labelled(spark, root)
    from creditlens.operators.classify import fit_lda
    a = fit_lda(rows, K_COLUMNS, "rating")
    scaled = rows.select("rating", *[(F.col(c) * 3.0 + 1.0).alias(c) for c in K_COLUMNS])
    b = fit_lda(scaled, K_COLUMNS, "rating")
    pa = [r[0] for r in rows.select(a.predict()).collect()]
    pb = [r[0] for r in scaled.select(b.predict()).collect()]
    assert pa == pb


def test_kmeans_search_matches_a_wide_search(spark):
    import numpy as np

    from creditlens.operators.cluster import kmeans_search
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(m, 1.0, (40, 3)) for m in rng.uniform(-6, 6, (7, 3))])
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double")
    found = kmeans_search(rows, ["id"], ["a", "b", "c"], [4, 5, 6, 7])

    def settle(centres):
        while True:
            d = ((x[:, None] - centres) ** 2).sum(axis=2)
            new = np.array([x[d.argmin(axis=1) == i].mean(axis=0) if (d.argmin(axis=1) == i).any() else c
                            for i, c in enumerate(centres)])
            if np.allclose(new, centres, atol=1e-12):
                return d.min(axis=1).sum()
            centres = new

    for k, run in found.items():
        best = min(settle(x[rng.choice(len(x), k, replace=False)]) for _ in range(150))
        assert run.converged and run.inertia <= 1.01 * best
        assert settle(run.centres) == pytest.approx(run.inertia)


def test_nearest_centres_match_plain_distances():
    from creditlens.operators.cluster import _assign
    rng = np.random.default_rng(6)
    x, centres = rng.integers(-3, 4, (500, 3)).astype(float), np.array([[0, 0, 0], [2, 0, 0], [0, 2, 0], [2, 0, 0]], float)
    d = ((x[:, None] - centres) ** 2).sum(axis=2)
    label, least = _assign(x, (x * x).sum(1), centres)
    assert (label == d.argmin(axis=1)).all() and (least == d.min(axis=1)).all()


def test_kmeans_sums_of_several_runs_match_plain_distances():
    from creditlens.operators.cluster import _sums
    rng = np.random.default_rng(7)
    x, centres = rng.integers(-3, 4, (500, 3)).astype(float), rng.integers(-2, 3, (5, 4, 3)).astype(float)
    centres[1, 3] = centres[1, 0]  # ties go to the lower index
    for c, got in zip(centres, _sums(x, centres)):
        d = ((x[:, None] - c) ** 2).sum(axis=2)
        own = d.argmin(axis=1)[:, None] == np.arange(4)
        assert (got[:, 0] == own.sum(axis=0)).all() and got[:, 1].sum() == d.min(axis=1).sum()
        assert (got[:, 2:] == own.T.astype(float) @ x).all()


def test_kmeans_rows_are_packed_into_blocks_once(spark):
    from creditlens.operators import cluster
    rows = spark.range(5000).selectExpr("id", "id * 0.5D AS a", "-id * 1D AS b").repartition(2)
    blocks = cluster._blocks(rows, ["id"], ["a", "b"]).collect()
    assert all(len(h) == len(x) <= cluster.BLOCK for h, x in blocks)
    x = np.concatenate([x for _, x in blocks])
    assert (x[np.argsort(x[:, 0])] == np.arange(5000)[:, None] * [0.5, -1]).all()


def test_kmeans_compares_settled_runs_only(spark, monkeypatch):
    from creditlens.operators import cluster
    compared, best = [], cluster._best
    monkeypatch.setattr(cluster, "_best", lambda runs: compared.append([r.converged for r in runs]) or best(runs))
    rows = spark.createDataFrame([(i, float(i * i % 101)) for i in range(200)], "id long, a double")
    cluster.kmeans_search(rows, ["id"], ["a"], [4])
    assert compared == [[True] * 10]


def test_component_weightings_follow_their_laws(spark):
    from creditlens.plans.factor_models import fitted
    from creditlens.plans.score_reports import component_score_weightings, component_weights
    path = data_root("sf0.001")
    _, fm = fitted(spark, path)
    scores = component_score_weightings(spark, path).toPandas()
    assert scores[["score_all", "score_rotated"]].mean().abs().max() < 1e-9
    assert scores["score_all"].var(ddof=0) == pytest.approx((fm.eigenvalues ** 3).sum() / 400)
    assert sum(component_weights(fm)["rotated"]) == pytest.approx(fm.eigenvalues[:5].sum() / 20)


def test_lda_ignores_columns_without_variance_of_their_own(spark):
    from creditlens.operators.classify import fit_lda
    rng = np.random.default_rng(2)
    y = rng.integers(1, 5, 300)
    a, b = rng.normal(y, 1.0), 1e6 * rng.normal(y % 2, 3.0)
    rows = spark.createDataFrame([(*map(float, r), int(k)) for *r, k in zip(a, b, np.full(300, 7.0), 2 * a, y)],
                                 "a double, b double, constant double, twice double, y int")
    plain = fit_lda(rows, ["a", "b"], "y")
    for extra in ("constant", "twice"):
        model = fit_lda(rows, ["a", "b", extra], "y")
        assert model.axes()[0][:2] == pytest.approx(plain.axes()[0])
        x, z = (np.array(rows.select(m.project(2)).collect()) for m in (plain, model))
        assert z == pytest.approx(x, abs=1e-6)
        assert rows.where(plain.predict() != model.predict()).count() == 0
