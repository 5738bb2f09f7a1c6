"""Chart and statistics jobs against NumPy/pandas computations over the odd-rows tables."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from marlin.plans import experiment_jobs as XJ
from marlin.plans import passenger_jobs as PJ
from marlin.plans import people_jobs as RJ
from marlin.plans import wine_jobs as WJ


@pytest.fixture(scope="module")
def passengers(odd):
    return pd.read_parquet(os.path.join(odd, "passengers.parquet"))


@pytest.fixture(scope="module")
def wines(odd):
    return pd.read_parquet(os.path.join(odd, "wines.parquet"))


def bins_of(values, nb):
    lo, hi = float(values.min()), float(values.max())
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / nb
    # the bin starts themselves decide where a value on an edge belongs
    idx = np.searchsorted(lo + np.arange(nb) * w, values, side="right") - 1
    return np.bincount(idx, minlength=nb), lo, w


def test_age_histogram(spark, odd, passengers):
    ages = passengers["age"].dropna().to_numpy()
    want, lo, w = bins_of(ages, 70)
    got = sorted(PJ.age_histogram(spark, odd).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in got] == list(want)
    assert got[0]["bin_start"] == pytest.approx(lo) and got[-1]["bin_end"] == pytest.approx(lo + 70 * w)


def test_wine_histograms(spark, odd, wines):
    got = {}
    for r in WJ.wine_histograms(spark, odd).collect():
        got.setdefault(r["column_name"], {})[r["bin"]] = r["n"]
    for c, nb in WJ.HISTOGRAM_BINS.items():
        want, _lo, _w = bins_of(wines[c].to_numpy(), nb)
        assert [got[c][b] for b in range(nb)] == list(want), c


def test_scaled_histograms(spark, odd, wines):
    got = {}
    for r in WJ.wine_histograms_scaled(spark, odd).collect():
        got.setdefault(r["column_name"], {})[r["bin"]] = r["n"]
    for c, (t, nb) in WJ.SCALED_BINS.items():
        v = wines[c].to_numpy()
        v = np.log10(v[v > 0]) if t == "log10" else np.sqrt(v[v >= 0])
        want, _lo, _w = bins_of(v, nb)
        assert [got[c][b] for b in range(nb)] == list(want), c


def test_age_density(spark, odd, passengers):
    got = {(r["sex"], r["x"]): r["density"] for r in PJ.age_density_by_sex(spark, odd).collect()}
    for sex, g in passengers.groupby("sex"):
        a = g["age"].dropna().to_numpy()
        if len(a) < 2 or a.std(ddof=1) == 0:
            continue
        h = a.std(ddof=1) * len(a) ** -0.2
        for x in range(81):
            want = np.exp(-0.5 * ((x - a) / h) ** 2).sum() / (len(a) * h * math.sqrt(2 * math.pi))
            assert got[(sex, float(x))] == pytest.approx(want, rel=1e-9, abs=1e-15)


def test_describe_by_quality(spark, odd, wines):
    got = {(r["column_name"], r["quality"]): r for r in WJ.wine_describe_by_quality(spark, odd).collect()}
    for c in ("alcohol", "chlorides", "ph"):
        for q, g in wines.groupby("quality"):
            x = np.sort(g[c].to_numpy())
            n = len(x)
            r = got[(c, q)]
            t = int(math.floor(0.1 * n))
            med = float(np.median(x))
            assert r["n"] == n and r["mean"] == pytest.approx(x.mean())
            assert r["median"] == pytest.approx(med)
            assert r["trimmed"] == pytest.approx(x[t:n - t].mean())
            assert r["mad"] == pytest.approx(1.4826 * float(np.median(np.abs(x - med))))
            if n >= 2:
                assert r["sd"] == pytest.approx(x.std(ddof=1))
                assert r["se"] == pytest.approx(x.std(ddof=1) / math.sqrt(n))


def box_numbers(x):
    q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    inside = x[(x >= lo_f) & (x <= hi_f)]
    return q1, med, q3, inside.min(), inside.max(), int(((x < lo_f) | (x > hi_f)).sum())


def test_wine_box_stats_and_outliers(spark, odd, wines):
    got = {(r["column_name"], r["quality"]): r for r in WJ.wine_box_stats(spark, odd).collect()}
    out = {(r["row_no"], r["column_name"]) for r in WJ.wine_box_outliers(spark, odd).collect()}
    want_out = set()
    for c in WJ.MEASURES:
        for q, g in wines.groupby("quality"):
            x = g[c].to_numpy()
            q1, med, q3, lw, uw, n_out = box_numbers(x)
            r = got[(c, q)]
            assert (r["q1"], r["median"], r["q3"]) == (pytest.approx(q1), pytest.approx(med), pytest.approx(q3))
            assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (lw, uw, n_out)
            iqr = q3 - q1
            for rn, v in zip(g["row_no"], x):
                if v < q1 - 1.5 * iqr or v > q3 + 1.5 * iqr:
                    want_out.add((rn, c))
    assert out == want_out


def test_stroop_box_stats(spark, odd):
    s = pd.read_parquet(os.path.join(odd, "stroop.parquet"))
    got = {r["condition"]: r for r in XJ.stroop_box_stats(spark, odd).collect()}
    for c in XJ.CONDITIONS:
        q1, med, q3, lw, uw, n_out = box_numbers(s[c].dropna().to_numpy())
        r = got[c]
        assert (r["q1"], r["median"], r["q3"]) == (pytest.approx(q1), pytest.approx(med), pytest.approx(q3))
        assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (lw, uw, n_out)


def test_paired_t_test(spark, odd):
    s = pd.read_parquet(os.path.join(odd, "stroop.parquet")).dropna(subset=list(XJ.CONDITIONS))
    d = (s["Incongruent"] - s["Congruent"]).to_numpy()
    r = XJ.stroop_paired_t_test(spark, odd).first()
    assert r["n"] == len(d) and r["mean_diff"] == pytest.approx(d.mean())
    assert r["t"] == pytest.approx(d.mean() / (d.std(ddof=1) / math.sqrt(len(d))))


def test_percent_stack(spark, odd, passengers):
    def band(a):
        if a is None or (isinstance(a, float) and math.isnan(a)):
            return "N/A"
        if a >= 60:
            return "60+"
        lo = 5 * math.floor(a / 5)
        return f"{lo}-{lo + 4}"

    p = passengers.assign(band=[band(a) for a in passengers["age"]])
    counts = p.groupby(["band", "survived"]).size()
    totals = p.groupby("band").size()
    got = {(r["age_band"], r["survived"]): r for r in PJ.survival_percent_stack(spark, odd).collect()}
    assert len(got) == len(counts)
    for (b, s), n in counts.items():
        r = got[(b, s)]
        share = n / totals[b]
        label = str(Decimal(repr(float(100 * share))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) + "%"
        assert (r["n"], r["share_label"]) == (n, label)
        assert r["share"] == pytest.approx(share)


def test_bootstrap_interval_bounds(spark, odd):
    for r in PJ.survival_rate_ci(spark, odd).collect():
        assert r["ci_low"] <= r["rate"] <= r["ci_high"]
        if r["n"] >= 100:
            se = math.sqrt(r["rate"] * (1 - r["rate"]) / r["n"])
            assert abs(r["ci_low"] - (r["rate"] - 1.96 * se)) <= 0.25 * se + 0.005
            assert abs(r["ci_high"] - (r["rate"] + 1.96 * se)) <= 0.25 * se + 0.005


def test_approx_quantiles_rank_error(spark, odd, wines):
    for r in WJ.wine_quantiles_approx(spark, odd).collect():
        x = np.sort(wines[r["column_name"]].to_numpy())
        n = len(x)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = r[name]
            assert v in set(x)
            lo, hi = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_scatter_sample(spark, odd, wines):
    a = WJ.wine_scatter_sample(spark, odd, n=50, seed=3).collect()
    b = WJ.wine_scatter_sample(spark, odd, n=50, seed=3).collect()
    assert sorted(a) == sorted(b) and len({r["row_no"] for r in a}) == min(50, len(wines))
    by_row = wines.set_index("row_no")
    for r in a:
        assert r["alcohol"] == by_row.loc[r["row_no"], "alcohol"]
        assert abs(r["quality_jitter"] - r["quality"]) <= 0.4


def test_ratio_columns(spark, odd):
    clean = {r["person_id"]: r for r in RJ.clean_dataset(spark, odd).collect()}

    def ratio(a, b):
        return None if a is None or b is None or b == 0 else a / b

    for r in RJ.people_component_ratios(spark, odd).collect():
        c = clean[r["person_id"]]
        tc = None if c["total_payments"] is None or c["total_stock_value"] is None else c["total_payments"] + c["total_stock_value"]
        assert r["salary_total_compensation_ratio"] == ratio(c["salary"], tc)
        assert r["bonus_total_pay_ratio"] == ratio(c["bonus"], c["total_payments"])
        assert r["restricted_stock_total_stock_ratio"] == ratio(c["restricted_stock"], c["total_stock_value"])
    for r in RJ.people_interaction_ratios(spark, odd).collect():
        c = clean[r["person_id"]]
        s, rr = c["from_this_person_to_poi"], c["from_poi_to_this_person"]
        active = None if s is None or rr is None else s + rr
        assert r["total_active_poi_interaction"] == active
        assert r["to_poi_total_active_poi_ratio"] == ratio(s, active)
        assert r["to_messages_to_poi_ratio"] == ratio(s, c["to_messages"])
        assert r["shared_poi_from_messages_ratio"] == ratio(c["shared_receipt_with_poi"], c["from_messages"])
