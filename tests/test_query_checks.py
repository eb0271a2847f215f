"""Query results checked against brute-force computations in pandas and numpy.

These queries have no SQL statement of their result (sketches, matrix
functions, fitted models); the checks recompute what they promise from the
raw rows, or from the curated rows that DuckDB derives with the statements in
`creditlens.plans.common`.
"""

import math

import numpy as np
import pandas as pd
import pytest

from creditlens.plans import classifiers, factor_models, profiling, ratings
from creditlens.plans.common import COMPLETE_CTE, CURRENT_FILINGS_CTE, labelled
from creditlens.schema import K_COLUMNS, MEASURE_COLUMNS
from tests.conftest import data_root, duck_for


def _raw(root: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_root(root)}/ratio_filings.parquet")


def _curated(root: str, complete: bool = False) -> pd.DataFrame:
    source = "complete" if complete else "current"
    ctes = f"{CURRENT_FILINGS_CTE}, {COMPLETE_CTE}" if complete else CURRENT_FILINGS_CTE
    return duck_for(data_root(root)).execute(f"WITH {ctes} SELECT * FROM {source}").df()


def _missing(s: pd.Series) -> pd.Series:
    return s.isna() if s.dtype.kind == "f" else s.isnull()


@pytest.mark.parametrize("root", ["odd", "sf0.01"])
def test_table_info_and_null_counts(spark, root):
    raw = _raw(root)
    info = {r["column"]: r for r in profiling.table_info(spark, data_root(root)).collect()}
    assert set(info) == set(raw.columns)
    for i, c in enumerate(raw.columns):
        assert info[c]["position"] == i + 1
        assert info[c]["non_null"] == int((~_missing(raw[c])).sum())
        assert info[c]["total_rows"] == len(raw)
    nulls = {r["column"]: r for r in profiling.null_counts(spark, data_root(root)).collect()}
    total = 0
    for c in raw.columns:
        miss = int(_missing(raw[c]).sum())
        total += miss
        assert nulls[c]["missing"] == miss
        assert nulls[c]["share"] == pytest.approx(miss / len(raw))
        assert nulls[c]["has_missing"] == (miss > 0)
    assert nulls["TOTAL"]["missing"] == total
    assert nulls["TOTAL"]["share"] == pytest.approx(total / (len(raw) * len(raw.columns)))


def test_approx_quantiles_within_rank_error(spark):
    cur = _curated("sf0.01")
    got = profiling.approx_ratio_quantiles(spark, data_root("sf0.01")).collect()
    assert len(got) == len(MEASURE_COLUMNS) * 7
    for r in got:
        x = np.sort(cur[r["column"]].dropna().to_numpy(dtype=float))
        n = len(x)
        below = int(np.searchsorted(x, r["value"], side="left"))
        upto = int(np.searchsorted(x, r["value"], side="right"))
        assert upto > below, f"{r['column']}: {r['value']} is not a value of the column"
        # Some 1-based rank of the value lies within 0.001 n of prob * n.
        target = r["prob"] * n
        gap = 0.0 if below + 1 <= target <= upto else min(abs(below + 1 - target), abs(upto - target))
        assert gap <= 0.001 * n + 1, (r["column"], r["prob"], gap)


def _kmo(r: np.ndarray):
    s = np.linalg.pinv(r)
    a = -s / np.sqrt(np.outer(np.diag(s), np.diag(s)))
    off = ~np.eye(len(r), dtype=bool)
    r2, a2 = (r ** 2) * off, (a ** 2) * off
    return r2.sum() / (r2.sum() + a2.sum()), r2.sum(1) / (r2.sum(1) + a2.sum(1))


def test_factorability_and_kmo_match_numpy(spark):
    x = _curated("sf0.01", complete=True)[K_COLUMNS].to_numpy(dtype=float)
    n, p = x.shape
    r = np.corrcoef(x, rowvar=False)
    chi2 = -(n - 1 - (2 * p + 5) / 6) * np.linalg.slogdet(r)[1]
    overall, per = _kmo(r)
    row = factor_models.factorability_test(spark, data_root("sf0.01")).first()
    assert row["n"] == n and row["p"] == p and row["df"] == p * (p - 1) // 2
    assert row["chi2"] == pytest.approx(chi2, rel=1e-6)
    assert row["kmo"] == pytest.approx(overall, rel=1e-6)
    got = {q["column"]: q["kmo"] for q in factor_models.kmo_per_ratio(spark, data_root("sf0.01")).collect()}
    for i, c in enumerate(K_COLUMNS):
        assert got[c] == pytest.approx(per[i], rel=1e-6)


def test_kmeans_ratings_are_a_fixed_point_with_true_distances(spark):
    rows = _curated("sf0.01", complete=True)
    x = rows[K_COLUMNS].to_numpy(dtype=float)
    z = (x - x.mean(0)) / np.where(x.std(0) == 0, 1.0, x.std(0))
    key = list(zip(rows["firm_id"], rows["fiscal_year"]))
    got = {(r["firm_id"], r["fiscal_year"]): (r["rating"], r["distance"])
           for r in ratings.kmeans_ratings(spark, data_root("sf0.01")).collect()}
    assert set(got) == set(key)
    lab = np.array([got[k][0] for k in key])
    dist = np.array([got[k][1] for k in key])
    assert sorted(set(lab)) == [1, 2, 3, 4]
    means = np.array([z[lab == k].mean(0) for k in (1, 2, 3, 4)])
    d2 = ((z[:, None, :] - means[None, :, :]) ** 2).sum(2)
    own = d2[np.arange(len(lab)), lab - 1]
    assert np.allclose(np.sqrt(own), dist, rtol=1e-6, atol=1e-9)
    assert (own <= d2.min(1) + 1e-9).all()
    # Rating 1 has the highest mean average z, rating 4 the lowest.
    avg_z = np.array([z[lab == k].mean() for k in (1, 2, 3, 4)])
    assert (np.diff(avg_z) < 0).all()


def test_logit_probabilities_sum_to_one_and_predict_the_argmax(spark):
    got = classifiers.logit_class_probabilities(spark, data_root("sf0.01")).collect()
    assert got
    for r in got:
        pr = np.array(r["probabilities"])
        assert math.isclose(pr.sum(), 1.0, rel_tol=1e-9)
        assert (pr >= 0).all()
        assert r["predicted"] == int(np.argmax(pr)) + 1


def _labelled(root: str, complete: bool) -> pd.DataFrame:
    from creditlens.plans.common import LATEST_RATINGS_CTE
    source = "complete" if complete else "current"
    sql = (f"WITH {CURRENT_FILINGS_CTE}, {COMPLETE_CTE}, {LATEST_RATINGS_CTE} "
           f"SELECT s.*, l.rating FROM {source} s JOIN latest l USING (firm_id, fiscal_year)")
    return duck_for(data_root(root)).execute(sql).df()


def test_lda_coefficients_match_numpy(spark):
    rows = _labelled("sf0.01", complete=True)
    x = rows[K_COLUMNS].to_numpy(dtype=float)
    y = rows["rating"].to_numpy()
    classes = sorted(set(y))
    n, mu = len(y), x.mean(0)
    means = {k: x[y == k].mean(0) for k in classes}
    within = sum((x[y == k] - means[k]).T @ (x[y == k] - means[k]) for k in classes) / (n - len(classes))
    got = {(r["rating"], r["term"]): r["coefficient"]
           for r in classifiers.lda_coefficients(spark, data_root("sf0.01")).collect()}
    assert len(got) == len(classes) * (len(K_COLUMNS) + 1)
    for k in classes:
        w = np.linalg.solve(within, means[k] - mu)
        b = np.log((y == k).mean()) - 0.5 * (means[k] + mu) @ w
        for i, c in enumerate(K_COLUMNS):
            assert got[(k, c)] == pytest.approx(w[i], rel=1e-6, abs=1e-9)
        assert got[(k, "const")] == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_rule_rating_report_matches_pandas(spark):
    rows = _labelled("sf0.01", complete=False)

    def rule(r):
        for rating, a, b, c in [(1, 1.5, 0.3, 15.0), (2, 1.0, 0.2, 10.0), (3, 0.0, 0.1, 5.0)]:
            if r["k1"] > a and r["k5"] > b and r["k15"] > c:
                return rating
        return 4

    actual = rows["rating"].to_numpy()
    # A missing ratio fails its comparison, as -inf does.
    ratios = rows[["k1", "k5", "k15"]].astype(float).fillna(-np.inf)
    pred = np.array([rule(r) for _, r in ratios.iterrows()])
    labels = sorted(set(actual) | set(pred))
    got = {r["label"]: r for r in _rule_report(spark)}
    per = []
    for k in labels:
        tp = int(((pred == k) & (actual == k)).sum())
        npred, support = int((pred == k).sum()), int((actual == k).sum())
        precision = tp / npred if npred else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        per.append((precision, recall, f1, support))
        row = got[str(k)]
        assert (row["precision"], row["recall"], row["f1"], row["support"]) == pytest.approx(
            (precision, recall, f1, support))
    acc = float((pred == actual).mean())
    assert got["accuracy"]["precision"] == pytest.approx(acc)
    assert got["accuracy"]["support"] == len(actual)
    arr = np.array(per)
    assert got["macro avg"]["f1"] == pytest.approx(arr[:, 2].mean())
    assert got["weighted avg"]["recall"] == pytest.approx((arr[:, 1] * arr[:, 3]).sum() / arr[:, 3].sum())


def _rule_report(spark):
    from creditlens.plans.rule_rating import rule_rating_report
    return rule_rating_report(spark, data_root("sf0.01")).collect()


def test_score_and_grade_firms_matches_numpy(spark):
    from creditlens.plans.jobs import score_and_grade_firms
    cur = _curated("sf0.01")
    var = cur[K_COLUMNS].astype(float).var(ddof=1)
    features = sorted(sorted(K_COLUMNS, key=lambda c: (-var[c], int(c[1:])))[:12], key=lambda c: int(c[1:]))
    scored = cur.dropna(subset=features)
    x = scored[features].to_numpy(dtype=float)
    z = (x - x.mean(0)) / x.std(0)
    lam, vec = np.linalg.eigh(np.corrcoef(z, rowvar=False))
    lam, vec = lam[::-1], vec[:, ::-1]
    m = max(1, int((lam > 1).sum()))
    vec = vec[:, :m] * np.where(vec[:, :m].sum(0) < 0, -1.0, 1.0)
    raw = (z @ vec) @ (lam[:m] / lam[:m].sum())
    score = 1000 * (raw - raw.min()) / (raw.max() - raw.min())
    edges = np.quantile(score, [0.2, 0.4, 0.6, 0.8])
    grade = 1 + (score[:, None] > edges[None, :]).sum(1)
    want = {k: (s, g, np.abs(s - edges).min())
            for k, s, g in zip(zip(scored["firm_id"], scored["fiscal_year"]), score, grade)}
    got = score_and_grade_firms(spark, data_root("sf0.01")).collect()
    assert len(got) == len(cur)
    for r in got:
        k = (r["firm_id"], r["fiscal_year"])
        if k not in want:
            assert r["score"] is None and r["grade"] is None
            continue
        s, g, to_edge = want[k]
        assert r["score"] == pytest.approx(s, rel=1e-6, abs=1e-6)
        if to_edge > 1e-6:
            assert r["grade"] == g


def test_later_year_errors_match_numpy(spark):
    root = data_root("sf0.01")
    data = labelled(spark, root).toPandas()
    train = data[data.fiscal_year <= 2009]
    labels = sorted(train.rating.unique())
    x, mean = train[K_COLUMNS].to_numpy(), train[K_COLUMNS].mean().to_numpy()
    means = {k: train.loc[train.rating == k, K_COLUMNS].mean().to_numpy() for k in labels}
    centred = x - np.array([means[k] for k in train.rating])
    inverse = np.linalg.pinv(centred.T @ centred / (len(x) - len(labels)))
    prior = {k: (train.rating == k).mean() for k in labels}
    w = {k: inverse @ (means[k] - mean) for k in labels}
    scores = np.array([data[K_COLUMNS].to_numpy() @ w[k] + np.log(prior[k]) - (means[k] + mean) @ w[k] / 2 for k in labels])
    data["wrong"] = np.array(labels)[scores.argmax(axis=0)] != data.rating
    for r in classifiers.out_of_time_class_errors(spark, root).collect():
        own = data[data.rating == r.rating]
        old, new = own[own.fiscal_year <= 2009], own[own.fiscal_year > 2009]
        assert (r.train_rows, r.test_rows) == (len(old), len(new)) and r.prior == pytest.approx(prior[r.rating])
        assert r.train_error == pytest.approx(old.wrong.mean()) and r.test_error == pytest.approx(new.wrong.mean())
