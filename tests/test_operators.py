"""Operators on small made-up inputs with answers worked by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from marlin.functions import columns as C
from marlin.functions.distributions import t_quantile, t_two_sided_p
from marlin.operators import describe as D
from marlin.operators import features as FE
from marlin.operators import inference as I
from marlin.operators import records as RC
from marlin.operators.splits import class_allotment, random_split, stratified_splits


def test_override_category(spark):
    df = spark.createDataFrame([(15.9, "male"), (16.0, "female"), (None, "male")], "age double, sex string")
    got = [r[0] for r in df.select(C.override_category("sex", "age", 16, "child")).collect()]
    assert got == ["child", "female", "male"]


def test_right_closed_cut(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 16.0, 16.5, 90.0, 91.0, None)], "x double")
    got = [r[0] for r in df.select(C.right_closed_cut("x", (0, 16, 40, 90), ("a", "b", "c"))).collect()]
    assert got == [None, "a", "b", "c", None, None]


def test_describe_and_box(spark):
    df = spark.createDataFrame([("g", float(x)) for x in list(range(1, 10)) + [100]], "g string, x double")
    r = D.describe_by(df, ["g"], "x").first()
    assert r["mean"] == pytest.approx(14.5)
    assert r["median"] == pytest.approx(5.5)
    assert r["trimmed"] == pytest.approx(5.5)
    assert r["mad"] == pytest.approx(3.7065)
    q = D.exact_quantiles(df, ["g"], "x", {"q1": 0.25, "q3": 0.75}).first()
    assert (q["q1"], q["q3"]) == (pytest.approx(3.25), pytest.approx(7.75))
    b = D.box_stats(df, ["g"], "x").first()
    assert (b["lower_whisker"], b["upper_whisker"], b["n_outliers"]) == (1.0, 9.0, 1)
    out = D.box_outliers(df, ["g"], "x").collect()
    assert [o["x"] for o in out] == [100.0]


def test_moments_against_numpy(spark):
    import numpy as np

    xs = [1.0, 2.0, 2.0, 3.0, 7.0, 11.0, 11.0, 4.5]
    df = spark.createDataFrame([("g", x) for x in xs], "g string, x double")
    r = D.describe_by(df, ["g"], "x").first()
    a = np.array(xs)
    n = len(a)
    m2, m3, m4 = [np.mean((a - a.mean()) ** k) for k in (2, 3, 4)]
    assert r["skew"] == pytest.approx(m3 / m2 ** 1.5 * ((n - 1) / n) ** 1.5)
    assert r["kurtosis"] == pytest.approx((m4 / m2 ** 2) * (1 - 1 / n) ** 2 - 3)
    assert r["sd"] == pytest.approx(a.std(ddof=1))


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([("x", float(v)) for v in range(5)], "column_name string, value double")
    h = D.histogram(df, "column_name", "value", {"x": 2}).orderBy("bin").collect()
    assert [r["n"] for r in h] == [2, 3]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([("x", 3.0)] * 4, "column_name string, value double")
    h = D.histogram(df, "column_name", "value", {"x": 4}).orderBy("bin").collect()
    assert sum(r["n"] for r in h) == 4 and h[0]["bin_start"] == 2.5 and h[-1]["bin_end"] == 3.5


def test_kde_integrates_to_one(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (20, 22, 25, 31, 40, 41, 45)], "g string, x double")
    dens = D.kde(df, ["g"], "x", [float(v) / 2 for v in range(-100, 300)]).collect()
    assert sum(r["density"] for r in dens) * 0.5 == pytest.approx(1.0, abs=1e-3)


def test_paired_t_test(spark):
    df = spark.createDataFrame([(10.0, 13.0), (12.0, 14.0), (14.0, 19.0), (16.0, 18.0), (None, 1.0)], "a double, b double")
    r = I.paired_t_test(df, "a", "b", 0.1).first()
    assert (r["n"], r["mean_diff"], r["df"]) == (4, 3.0, 3)
    assert r["t"] == pytest.approx(4.242641, rel=1e-6)
    assert r["p_value"] == pytest.approx(0.0240, abs=1e-4)
    assert r["reject"] is True


def test_t_distribution_tables():
    assert t_quantile([0.95], [23])[0] == pytest.approx(1.714, abs=1e-3)
    assert t_two_sided_p([2.121320], [3])[0] == pytest.approx(0.1240, abs=1e-4)


def test_cor_test_and_trend(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), (2, 4, 5, 4, 5))], "x double, y double")
    r = I.cor_tests(df, [("x", "y")]).first()
    assert r["r"] == pytest.approx(0.774597, rel=1e-6)
    assert r["t"] == pytest.approx(2.121320, rel=1e-6)
    assert r["p_value"] == pytest.approx(0.1240, abs=1e-4)
    assert r["ci_low"] == pytest.approx(math.tanh(math.atanh(0.774597) - 1.959964 / math.sqrt(2)), rel=1e-4)
    t = I.linear_trend(df.withColumn("g", F.lit(1)), ["g"], "x", "y").first()
    assert (t["slope"], t["intercept"]) == (pytest.approx(0.6), pytest.approx(2.2))


def test_safe_fraction(spark):
    df = spark.createDataFrame([(1, 4), (None, 4), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(C.safe_fraction("a", "b")).collect()] == [0.25, 0.0, 0.0]


def test_scalers(spark):
    df = spark.createDataFrame([(i, [float(v), 5.0]) for i, v in enumerate((1, 2, 3))], "id int, features array<double>")
    mm = [r["features"] for r in FE.minmax_scale(df).orderBy("id").collect()]
    assert mm == [[0.0, 0.0], [0.5, 0.0], [1.0, 0.0]]
    st = [r["features"][0] for r in FE.standard_scale(df).orderBy("id").collect()]
    assert st == [pytest.approx(-1.224745, rel=1e-6), pytest.approx(0.0), pytest.approx(1.224745, rel=1e-6)]


def test_anova_f_dense_and_sparse_agree(spark):
    rows = [(0.0, [1.0]), (0.0, [2.0]), (0.0, [3.0]), (1.0, [5.0]), (1.0, [6.0]), (1.0, [7.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    assert FE.anova_f_dense(df, ["x"]).first()["f_score"] == pytest.approx(24.0)
    entries = spark.createDataFrame([("x", c, v[0]) for c, v in rows], "term string, cls double, weight double")
    assert FE.anova_f_sparse(entries, {0.0: 3, 1.0: 3}).first()["f_score"] == pytest.approx(24.0)


def test_class_weights(spark):
    df = spark.createDataFrame([(0.0,)] * 9 + [(1.0,)], "label double")
    got = {r["label"]: r["weight"] for r in FE.class_weights(df).collect()}
    assert got == {0.0: pytest.approx(0.2), 1.0: pytest.approx(1.8)}


def test_patch_records(spark):
    # made-up personnel rows and corrections for the test
    people = spark.createDataFrame(
        [(1, "u", "A B", "10", "NaN", True, "a@x"), (2, "u", "C D", "20", "5", False, "NaN")],
        "person_id long, unit string, name string, salary string, bonus string, poi boolean, email_address string",
    )
    for c in RC.NUMERIC_COLUMNS:
        if c not in people.columns:
            people = people.withColumn(c, F.lit("NaN"))
    patches = people.where("person_id = 1").withColumn("salary", F.lit(None).cast("string")).withColumn(
        "patch_id", F.lit(7)).withColumn("patched_at", F.lit("2023-01-01").cast("timestamp"))
    new = people.where("person_id = 2").withColumn("person_id", F.lit(3).cast("long")).withColumn(
        "patch_id", F.lit(8)).withColumn("patched_at", F.lit("2023-01-01").cast("timestamp"))
    out = {r["person_id"]: r for r in RC.patch_records(RC.type_records(people), patches.unionByName(new).unionByName(new)).collect()}
    assert out[1]["salary"] is None and out[1]["patched"] is True
    assert out[2]["salary"] == 20 and out[2]["patched"] is False and out[2]["email_address"] is None
    assert out[3]["salary"] == 20 and out[3]["patched"] is True
    assert len(out) == 3


def test_splits(spark):
    df = spark.createDataFrame([(i, 1.0 if i % 8 == 0 else 0.0) for i in range(200)], "id long, label double")
    a = rows_of(random_split(df, "id", 0.3, 5).collect())
    b = rows_of(random_split(df.repartition(7), "id", 0.3, 5).collect())
    assert a == b
    n_test = sum(1 for r in a if r[2] == "test")
    assert abs(n_test - 60) <= 4 * math.sqrt(0.21 * 200) + 1
    s = stratified_splits(df, "id", "label", 5, 0.1, 3).collect()
    for sid in range(1, 6):
        part = [r for r in s if r["split_id"] == sid]
        assert len(part) == 20
        assert sum(1 for r in part if r["label"] == 1.0) in (2, 3)
    assert sum(class_allotment({0: 7, 1: 3}, 4).values()) == 4


def test_quantiles_of_a_hot_group_split_over_slices(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    hot = rng.normal(size=3000).round(4)
    cold = rng.normal(size=40).round(4)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [(None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(6)
    vc = D.value_counts(df, ["g"], "x")
    cum = D.cumulative(vc, ["g"], "x", n_parts=12)
    assert cum.select("__part" if "__part" in cum.columns else F.lit(0)).count() == vc.count()
    q = {r["g"]: r for r in D.exact_quantiles(df, ["g"], "x", {"q1": 0.25, "median": 0.5, "q9": 0.9}).collect()}
    for g, vals in (("hot", hot), ("cold", cold), (None, np.array([1.0, 2.0]))):
        for name, p in (("q1", 0.25), ("median", 0.5), ("q9", 0.9)):
            assert q[g][name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_covariance_combines_partitions(spark):
    import numpy as np

    rng = np.random.default_rng(8)
    X = rng.normal(loc=1e6, scale=3.0, size=(500, 4))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(X)], "id int, features array<double>")
    n, mean, cov = FE.covariance(df.repartition(7), "features")
    assert n == 500
    assert np.allclose(mean, X.mean(axis=0))
    assert np.allclose(cov, np.cov(X, rowvar=False), rtol=1e-9, atol=1e-9)


def test_cut_include_lowest(spark):
    df = spark.createDataFrame([(x,) for x in (3.0, 4.0, 6.0, 9.0)], "x double")
    labels = C.interval_labels((3, 4, 6, 9))
    assert labels == ["(3,4]", "(4,6]", "(6,9]"]
    plain = [r[0] for r in df.select(C.right_closed_cut("x", (3, 4, 6, 9), labels)).collect()]
    lowest = [r[0] for r in df.select(C.right_closed_cut("x", (3, 4, 6, 9), labels, include_lowest=True)).collect()]
    assert plain == [None, "(3,4]", "(4,6]", "(6,9]"]
    assert lowest == ["(3,4]", "(3,4]", "(4,6]", "(6,9]"]


def test_small_aggregates(spark):
    from marlin.operators.aggregate import cross_counts_wide, drop_missing, mean_ci

    df = spark.createDataFrame(
        [(1, "male", 1.0), (1, "female", None), (2, "male", 3.0), (2, "male", 5.0)], "pclass int, sex string, v double"
    )
    assert drop_missing(df, ["v"]).count() == 3 and drop_missing(df).count() == 3
    wide = {r["pclass"]: (r["female"], r["male"]) for r in cross_counts_wide(df, "pclass", "sex", ["female", "male"]).collect()}
    assert wide == {1: (1, 1), 2: (0, 2)}
    ci = {r["pclass"]: r for r in mean_ci(df, ["pclass"], "v").collect()}
    assert ci[2]["mean"] == 4.0 and ci[2]["ci_low"] == pytest.approx(4.0 - 1.959964 * math.sqrt(2) / math.sqrt(2))


def test_remove_keys(spark):
    records = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "person_id long, name string")
    keys = spark.createDataFrame([(2,), (2,), (99,)], "person_id long")
    assert sorted(r["person_id"] for r in RC.remove_keys(records, keys, "person_id").collect()) == [1, 3]


def test_trend_band(spark):
    import numpy as np

    xs = np.array([1.0, 2.0, 3.0, 4.0, 5.0, 7.0])
    ys = np.array([2.0, 4.0, 5.0, 4.0, 5.0, 8.0])
    df = spark.createDataFrame([("g", float(a), float(b)) for a, b in zip(xs, ys)], "g string, x double, y double")
    got = {r["x"]: r for r in I.trend_band(df, ["g"], "x", "y", [0.0, 3.0, 10.0]).collect()}
    b, a = np.polyfit(xs, ys, 1)
    n = len(xs)
    s = math.sqrt(((ys - (a + b * xs)) ** 2).sum() / (n - 2))
    tq = t_quantile([0.975], [n - 2])[0]
    for x0 in (0.0, 3.0, 10.0):
        half = tq * s * math.sqrt(1 / n + (x0 - xs.mean()) ** 2 / ((xs - xs.mean()) ** 2).sum())
        assert got[x0]["fit"] == pytest.approx(a + b * x0)
        assert got[x0]["upper"] - got[x0]["fit"] == pytest.approx(half, rel=1e-6)
