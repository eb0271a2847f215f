"""Hand-checked small inputs with values from the formulas (see the docstrings)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.functions import distributions, linalg
from creditlens.operators import evaluate as E
from creditlens.operators import prepare, profile
from creditlens.operators import transforms as T
from creditlens.operators.classify import fit_lda
from creditlens.operators.correlation import correlation_tests, trend_line
from creditlens.operators.quantiles import exact_quantiles
from creditlens.operators.sampling import holdout_quotas, round_half_even_share, stratified_sample

X = [1.0, 2.0, 3.0, 4.0, 10.0, 100.0]


@pytest.fixture(scope="module")
def xdf(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(X)], "id long, x double")


def test_profile_moments_and_quantiles(xdf):
    p = profile.profile(xdf, ["x"]).first()
    assert p["mean"] == pytest.approx(20.0)
    assert p["median"] == pytest.approx(3.5)
    assert p["variance"] == pytest.approx(1546.0)
    assert p["q95"] == pytest.approx(77.5)
    low = {r["prob"]: r["value"] for r in profile.lower_quantiles(xdf, ["x"], [0.95]).collect()}
    assert low[0.95] == 10.0


def test_shape_stats(xdf):
    s = profile.shape_stats(xdf, ["x"]).first()
    assert s["skewness"] == pytest.approx(2.414806, abs=1e-6)
    assert s["kurtosis"] == pytest.approx(5.861566, abs=1e-6)
    assert s["shape"] == "right"


def test_hampel_histogram_and_grades(xdf):
    h = prepare.hampel_bounds(xdf, ["x"]).first()
    assert h["mad"] == 2.0 and h["removed"] == 1 and h["kept"] == 5
    bins = [r["count"] for r in profile.histograms(xdf, ["x"], 3).orderBy("bin").collect()]
    assert bins == [5, 0, 1]
    grades = [r["grade"] for r in T.quantile_grade(xdf, "x", 4).orderBy("id").collect()]
    assert grades == [1, 1, 2, 3, 4, 4]


def test_hampel_bounds_with_empty_and_odd_columns(spark):
    rows = [(1.0, None, 3, math.inf), (2.0, None, 3, 1.0), (None, None, 4, 1.0), (90.0, None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c int, d double")
    got = {r["column"]: tuple(r)[1:7] for r in prepare.hampel_bounds(df, ["a", "b", "c", "d"], 2.0).collect()}
    assert got == {"a": (2.0, 1.0, 0.0, 4.0, 2, 1), "c": (3.0, 0.0, 3.0, 3.0, 2, 1), "d": (1.0, 0.0, 1.0, 1.0, 2, 1)}
    assert prepare.hampel_bounds(df, ["b"]).count() == prepare.hampel_bounds(df.where("false"), ["a"]).count() == 0


def test_repeated_edges_are_an_error(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.0, 0.0, 0.0, 1.0, 2.0]], "x double")
    with pytest.raises(ValueError):
        T.quantile_grade(df, "x", 4, strict=True)


def test_quantiles_with_nulls_ties_and_one_row(spark):
    rows = [("a", None), ("a", 5.0), ("b", 1.0), ("b", 1.0), ("b", 1.0), ("b", 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["prob"]): r["value"] for r in exact_quantiles(df, "x", [0.5, 0.9], ["g"]).collect()}
    assert got[("a", 0.5)] == 5.0 and got[("a", 0.9)] == 5.0
    assert got[("b", 0.5)] == 1.0 and got[("b", 0.9)] == pytest.approx(np.quantile([1, 1, 1, 2], 0.9))


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_quantiles_when_brackets_are_narrowed(spark, method):
    """Brackets wider than a few rows are narrowed; results still equal numpy's."""
    rng = np.random.default_rng(7)
    big = np.round(rng.lognormal(0.0, 2.0, 6000), 2)          # many repeated values
    big[:1500] = 3.0                                            # one value holds a quarter
    rows = [("hot", float(v)) for v in big] + [("hot", None)] * 40
    rows += [("flat", 2.5)] * 300 + [("one", -1.0)]
    rows += [("wide", float(v)) for v in rng.normal(0, 1e6, 2000)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.999, 1.0]
    got = {(r["g"], r["prob"]): (r["n"], r["value"])
           for r in exact_quantiles(df, "x", probs, ["g"], method=method, accuracy=100,
                                    max_bracket_rows=5).collect()}
    np_method = "linear" if method == "linear" else "lower"
    for g in ("hot", "flat", "one", "wide"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for q in probs:
            n, value = got[(g, q)]
            assert n == len(vals)
            assert value == pytest.approx(float(np.quantile(vals, q, method=np_method)), rel=1e-12)


def test_correlation_test_and_trend_line(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "x double, y double")
    t = correlation_tests(df, ["x", "y"]).first()
    assert t["r"] == pytest.approx(0.8)
    assert t["p_value"] == pytest.approx(0.2, abs=1e-9)
    line = trend_line(df, "x", "y").first()
    assert line["slope"] == pytest.approx(0.8) and line["intercept"] == pytest.approx(0.5)


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "x double, y double")
    assert correlation_tests(df, ["x", "y"]).first()["r"] is None


def test_distribution_tails():
    assert distributions.t_two_sided_p(2.0, 10) == pytest.approx(0.0733880, abs=1e-6)
    assert distributions.chi2_sf(67.350801, 3) == pytest.approx(1.58e-14, rel=0.05)
    assert distributions.chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-6)


def test_bartlett_kmo_eigen_closed_form():
    r = np.full((3, 3), 0.5)
    np.fill_diagonal(r, 1.0)
    chi2, df, _ = linalg.bartlett(r, 100)
    assert chi2 == pytest.approx(67.350801, abs=1e-5) and df == 3
    assert linalg.kmo(r)[0] == pytest.approx(0.692308, abs=1e-6)
    w, _ = linalg.eigh_desc(r)
    assert w == pytest.approx([2.0, 0.5, 0.5])


def test_rotations_keep_communalities():
    rng = np.random.default_rng(3)
    load = rng.normal(size=(8, 3)) * 0.5
    for rotated in (linalg.varimax(load), linalg.quartimax(load)):
        assert (rotated ** 2).sum(1) == pytest.approx((load ** 2).sum(1))
        assert np.all(rotated.sum(0) > 0)


def test_exact_sample_quotas(spark):
    sizes = {1: 4, 2: 5, 3: 15, 4: 25, 5: 35}
    rows = [(c * 1000 + i, c) for c, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id long, label int")
    got = {r["label"]: r["count"] for r in stratified_sample(df, "label", ["id"], 1, 10, 7).groupBy("label").count().collect()}
    assert {c: got.get(c, 0) for c in sizes} == {1: 0, 2: 0, 3: 2, 4: 2, 5: 4}
    assert [round_half_even_share(n, 1, 10) for n in (4, 5, 15, 25, 35)] == [0, 0, 2, 2, 4]


def test_sample_does_not_depend_on_partitioning(spark):
    rows = [(i, i % 3) for i in range(3000)]
    a = spark.createDataFrame(rows, "id long, label int").repartition(7)
    b = spark.createDataFrame(rows, "id long, label int").coalesce(1)
    pa = sorted(r["id"] for r in stratified_sample(a, "label", ["id"], 1, 10, 5).collect())
    pb = sorted(r["id"] for r in stratified_sample(b, "label", ["id"], 1, 10, 5).collect())
    assert pa == pb and len(pa) == 300


def test_holdout_quotas_largest_remainder():
    q = holdout_quotas({1: 7, 2: 7, 3: 3}, 1, 5)
    assert sum(q.values()) == math.ceil(17 / 5)
    assert q == {1: 2, 2: 1, 3: 1}


def test_lda_small_case(spark):
    rows = [(0.0, 1), (2.0, 1), (4.0, 2), (6.0, 2), (8.0, 3), (10.0, 3)]
    m = fit_lda(spark.createDataFrame(rows, "x double, label int"), ["x"], "label")
    assert m.within_cov[0, 0] == pytest.approx(2.0)
    assert m.coef[:, 0] == pytest.approx([-2.0, 0.0, 2.0])
    assert m.const == pytest.approx(np.log(1 / 3) + np.array([6.0, 0.0, -14.0]))
    df = spark.createDataFrame([(2.9,), (3.1,), (6.9,), (7.1,)], "x double")
    assert [r[0] for r in df.select(m.predict()).collect()] == [1, 2, 2, 3]


def test_evaluation_small_case(spark):
    pairs = [(1, 1), (1, 2), (2, 2), (2, 2), (3, 1), (4, 4)]
    df = spark.createDataFrame(pairs, "actual int, predicted int")
    assert E.accuracy(df, "actual", "predicted").first()["accuracy"] == pytest.approx(4 / 6)
    errs = {r["rating"]: r["error_rate"] for r in E.class_errors(df, "actual", "predicted", [1, 2, 3, 4]).collect()}
    assert errs == {1: 0.5, 2: 0.0, 3: 1.0, 4: 0.0}
    dev = {r["deviation"]: r["count"] for r in E.deviations(df, "actual", "predicted").collect()}
    assert dev == {-3: 0, -2: 1, -1: 0, 0: 4, 1: 1, 2: 0, 3: 0}
    s = E.deviation_summary(df, "actual", "predicted").first()
    assert s["within_one_share"] == pytest.approx(5 / 6) and s["good"] is False
    cm = E.confusion_matrix(df, "actual", "predicted", [1, 2, 3, 4])
    assert cm.count() == 16 and cm.agg(F.sum("count")).first()[0] == 6


def test_rule_rating_cases(spark):
    rows = [(2.0, 0.4, 20.0), (1.5, 0.4, 20.0), (0.5, 0.15, 6.0), (None, 0.4, 20.0)]
    df = spark.createDataFrame(rows, "k1 double, k5 double, k15 double")
    assert [r[0] for r in df.select(T.rule_rating()).collect()] == [1, 2, 3, 4]


def test_fixed_point_text(spark):
    df = spark.createDataFrame([(0.876,), (-0.994,), (1.0,), (-0.001,), (0.2,), (None,)], "r double")
    got = [r[0] for r in df.select(T.fixed_point_text(F.col("r"), 2, 0.3)).collect()]
    assert got == ["0.88", "-0.99", "1.00", "", "", None]


def test_exact_selection_with_two_level_buckets_matches_brute_force(spark):
    """Tiny buckets force both bucket levels; the chosen rows are still the smallest hashes."""
    from creditlens.operators.sampling import key_hash, select_exact
    rows = [(i, "hot" if i % 3 else ("a" if i % 2 else "b"), i % 7) for i in range(3000)]
    rows += [(i, "none", 0) for i in range(3000, 3005)]
    df = spark.createDataFrame(rows, "id long, cls string, other int").repartition(7)
    quotas = {"hot": 1234, "a": 77, "b": 1, "none": 0}
    got = select_exact(df, "cls", ["id"], quotas, seed=5, bucket_rows=2, level_bits=2)
    chosen = {r["id"] for r in got.where("_chosen").collect()}
    assert got.count() == len(rows)
    pdf = df.withColumn("_h", key_hash(["id"], 5)).toPandas()
    # Rows are taken in unsigned order of the 64-bit hash (buckets are its top bits).
    pdf["_u"] = pdf["_h"].astype("int64").to_numpy().view("uint64")
    want = set()
    for cls, q in quotas.items():
        part = pdf[pdf["cls"] == cls].sort_values(["_u", "id"])
        want |= set(part["id"].head(q))
    assert chosen == want
    default = {r["id"] for r in select_exact(df, "cls", ["id"], quotas, seed=5).where("_chosen").collect()}
    assert default == want


def test_noise_eigenvalues_match_simulated_tables(spark):
    from creditlens.operators.factors import noise_eigenvalues
    n, p, reps = 60, 5, 4000
    got = noise_eigenvalues(spark, n, p, reps, seed=3).toPandas()
    assert got.groupby("rep")["eigenvalue"].sum().to_numpy() == pytest.approx(np.full(reps, p))
    rng = np.random.default_rng(1)
    drawn = [np.linalg.eigvalsh(np.corrcoef(rng.standard_normal((n, p)), rowvar=False))[::-1] for _ in range(reps)]
    q95 = got.groupby("component")["eigenvalue"].quantile(0.95).to_numpy()
    assert q95 == pytest.approx(np.quantile(drawn, 0.95, axis=0), rel=0.01)


def test_minres_with_an_active_bound_has_no_better_row():
    from creditlens.functions.linalg import minres
    rng = np.random.default_rng(5)
    true = np.array([[0.999, 0.0], [0.95, 0.2], [0.9, -0.3], [0.2, 0.7], [0.1, 0.8], [0.5, 0.5]])
    r = true @ true.T
    r[0, 1] = r[1, 0] = 0.99
    np.fill_diagonal(r, 1.0)
    loads = minres(r, 2)

    def loss(x):
        gap = r - x @ x.T
        return (gap ** 2).sum() - (np.diag(gap) ** 2).sum()

    assert ((loads ** 2).sum(axis=1) <= 0.995 + 1e-9).all()
    assert (loads ** 2).sum(axis=1).max() == pytest.approx(0.995)
    for i in range(len(r)):
        for size in (1e-1, 1e-2, 1e-3):
            for _ in range(200):
                moved = loads.copy()
                moved[i] += size * rng.standard_normal(2)
                moved[i] *= min(1.0, np.sqrt(0.995 / (moved[i] @ moved[i])))
                assert loss(moved) >= loss(loads) - 1e-9


@pytest.mark.parametrize("gamma,rotate", [(1.0, "varimax"), (0.0, "quartimax")])
def test_rotations_reach_the_best_angle(gamma, rotate):
    from creditlens.functions import linalg
    rng = np.random.default_rng(2)
    a = rng.uniform(-1, 1, (8, 2)) / 2
    h = np.sqrt((a * a).sum(axis=1, keepdims=True)) if gamma else 1.0

    def criterion(x):
        x = (x / h) ** 2
        return (x ** 2).sum() - gamma / len(x) * (x.sum(axis=0) ** 2).sum()

    turns = [np.array([[np.cos(t), -np.sin(t)], [np.sin(t), np.cos(t)]]) for t in np.linspace(0, np.pi, 2000)]
    best = max(criterion(a @ t) for t in turns)
    assert criterion(getattr(linalg, rotate)(a)) >= best - 1e-9 > criterion(a)


def test_distinct_counts_with_nulls_and_constants(spark):
    from creditlens.operators.profile import distinct_counts
    df = spark.createDataFrame([(1.0, None, "a"), (1.0, None, "b"), (2.0, None, "b"), (None, None, "b")],
                               "x double, y double, s string")
    for null_is_value, want in ((True, {"x": 3, "y": 1, "s": 2}), (False, {"x": 2, "y": 0, "s": 2})):
        assert {r[0]: r[1] for r in distinct_counts(df, ["x", "y", "s"], null_is_value).collect()} == want


def test_quantiles_join_by_shuffle_beyond_the_broadcast_bound(spark, monkeypatch):
    import creditlens.session as session
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    df = spark.createDataFrame([(i % 3 or None, float(i * 7 % 50)) for i in range(300)], "g int, x double")
    pdf = df.toPandas()
    got = {(r["g"], r["prob"]): r["value"] for r in exact_quantiles(df, "x", [0.1, 0.5], ["g"], max_bracket_rows=3).collect()}
    for g, part in pdf.groupby("g", dropna=False):
        for q in (0.1, 0.5):
            assert got[(None if np.isnan(g) else int(g), q)] == pytest.approx(part["x"].quantile(q))


def test_quantiles_read_their_rows_twice(spark, scratch_dir, monkeypatch):
    import creditlens.operators.quantiles as quantiles
    source = f"{scratch_dir}/quantile-rows"
    spark.range(20_000).selectExpr("id % 2 AS g", "CAST(id * 7919 % 20011 AS double) AS x").write.parquet(source)
    files, cut, reads = set(spark.read.parquet(source).inputFiles()), quantiles.cut_lineage, []

    def counted(df):
        reads.append(bool(files & set(df.inputFiles())))
        return cut(df)

    monkeypatch.setattr(quantiles, "cut_lineage", counted)
    rows = spark.read.parquet(source)
    found = exact_quantiles(rows, "x", [0.1, 0.5, 0.99], ["g"], accuracy=1000)
    assert sum(reads) + bool(files & set(found.inputFiles())) == 2
    for g, part in rows.toPandas().groupby("g"):
        got = {r.prob: r.value for r in found.where(F.col("g") == g).collect()}
        assert got == pytest.approx({q: part["x"].quantile(q) for q in (0.1, 0.5, 0.99)})


def test_quantiles_when_the_sketch_is_far_off(spark, monkeypatch):
    """Cut points only guide the search: with useless ones the order statistics are still exact."""
    monkeypatch.setattr(F, "percentile_approx", lambda column, shares, accuracy: F.array(*[F.min(column) + 1] * len(shares)))
    df = spark.createDataFrame([(float(i * 7 % 101),) for i in range(101)] * 2, "x double")
    got = {r.prob: r.value for r in exact_quantiles(df, "x", [0.25, 0.5, 0.9], method="lower").collect()}
    assert got == {q: float(int(201 * q) // 2) for q in (0.25, 0.5, 0.9)}
