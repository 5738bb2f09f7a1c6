"""Personnel-record jobs against a direct pandas computation on the odd-rows data."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from marlin.operators.records import NUMERIC_COLUMNS
from marlin.plans import people_jobs as PJ


def whole(v):
    if v is None:
        return None
    t = v.strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def email(v):
    if v is None or v.strip().lower() in ("nan", ""):
        return None
    return v


def typed(df):
    out = df.copy()
    for c in NUMERIC_COLUMNS:
        out[c] = pd.Series([whole(v) for v in df[c]], index=df.index, dtype=object)
    out["email_address"] = pd.Series([email(v) for v in df["email_address"]], index=df.index, dtype=object)
    return out


@pytest.fixture(scope="module")
def people(odd):
    return typed(pd.read_parquet(os.path.join(odd, "people.parquet")))


@pytest.fixture(scope="module")
def patched(odd, people):
    p = pd.read_parquet(os.path.join(odd, "record_patches.parquet")).drop_duplicates("patch_id")
    p = typed(p.astype(object).where(pd.notna(p), None))
    win = p.sort_values(["patched_at", "patch_id"]).groupby("person_id").tail(1)
    rec = {r["person_id"]: dict(r, patched=False) for r in people.to_dict("records")}
    for r in win.to_dict("records"):
        rec[r["person_id"]] = dict({k: r[k] for k in people.columns}, patched=True)
    return rec


def _is_person(r):
    name = (r["name"] or "").strip().upper()
    if name == "TOTAL" or name.startswith("THE "):
        return False
    return any(r[c] is not None and not (isinstance(r[c], float) and math.isnan(r[c])) for c in NUMERIC_COLUMNS)


def test_load(spark, odd, people):
    got = {r["person_id"]: r.asDict() for r in PJ.people_load(spark, odd).collect()}
    for r in people.to_dict("records"):
        g = got[r["person_id"]]
        for c in NUMERIC_COLUMNS + ("email_address",):
            assert g[c] == r[c], (r["person_id"], c)


def test_patch_and_outliers(spark, odd, patched):
    got = {r["person_id"]: r.asDict() for r in PJ.people_patch_records(spark, odd).collect()}
    assert got.keys() == patched.keys()
    for k, r in patched.items():
        for c in ("salary", "bonus", "name", "email_address", "patched", "poi"):
            assert got[k][c] == r[c], (k, c)
    kept = {r["person_id"] for r in PJ.people_remove_outliers(spark, odd).collect()}
    assert kept == {k for k, r in patched.items() if _is_person(r)}


def test_fractions_and_matrix(spark, odd, patched):
    clean = {r["person_id"]: r for r in PJ.people_clean_dataset(spark, odd).collect()}
    for k, r in clean.items():
        a, b = r["from_poi_to_this_person"], r["to_messages"]
        assert r["fraction_from_poi"] == (a / b if a is not None and b else 0.0)
    m = {r["person_id"]: r for r in PJ.people_feature_matrix(spark, odd).collect()}
    for k, r in m.items():
        assert len(r["features"]) == 21 and any(v != 0 for v in r["features"])
        assert r["label"] == (1.0 if clean[k]["poi"] else 0.0)
    dropped = set(clean) - set(m)
    for k in dropped:
        assert all((clean[k][c] or 0) == 0 for c in PJ.FEATURES)


def test_watchlist_flags(spark, odd):
    wl = pd.read_parquet(os.path.join(odd, "watchlist.parquet"))
    wl = wl[wl["address"].notna()]
    norm = {}
    for a, f in zip(wl["address"], wl["flag"]):
        key = a.strip().lower()
        norm[key] = norm.get(key, False) or f.strip().lower() == "y"
    for r in PJ.watchlist_flags(spark, odd).join(PJ.people_load(spark, odd), "person_id").collect():
        e = r["email_address"]
        key = None if e is None else e.strip().lower()
        if key in norm:
            assert r["on_watchlist"] and r["watch_flag"] == ("y" if norm[key] else "n")
        else:
            assert not r["on_watchlist"] and r["watch_flag"] is None


def test_export_round_trip(spark, odd):
    back = {r["person_id"]: r for r in PJ.people_export_csv(spark, odd).collect()}
    clean = {str(r["person_id"]): r for r in PJ.clean_dataset(spark, odd).collect()}
    assert back.keys() == clean.keys()
    for k, r in clean.items():
        assert back[k]["poi"] == ("true" if r["poi"] else "false")
        assert back[k]["salary"] == ("NaN" if r["salary"] is None else str(r["salary"]))
        assert float(back[k]["fraction_to_poi"]) == r["fraction_to_poi"]


def test_pca_spectrum(spark, odd):
    rows = PJ.people_pca(spark, odd).orderBy("component").collect()
    assert len(rows) == 21
    assert rows[-1]["cumulative_ratio"] == pytest.approx(1.0)
    ev = [r["explained_variance"] for r in rows]
    assert ev == sorted(ev, reverse=True)


def test_keyed_records_round_trip(spark, odd):
    back = PJ.people_keyed_records(spark, odd)
    clean = PJ.clean_dataset(spark, odd)
    assert back.exceptAll(clean.select(*back.columns)).count() == 0
    assert clean.select(*back.columns).exceptAll(back).count() == 0
    assert back.columns[:2] == ["person_id", "poi"]


def test_delimited_round_trip(spark, tmp_path):
    from marlin.sources.files import read_delimited

    # made-up rows with a quote, a separator, a tab, non-ASCII text and a missing value
    rows = [(1, 'say "hi"', 2.5), (2, "a,b", None), (3, "tab\there", 0.0), (4, "Nezudistraße", -1.0)]
    schema = "id int, text string, x double"
    df = spark.createDataFrame(rows, schema)
    for sep in (",", "\t"):
        path = str(tmp_path / f"out{ord(sep)}")
        df.write.option("header", True).option("sep", sep).option("nullValue", "NA").option("escape", '"').csv(path)
        back = read_delimited(spark, path, schema, sep=sep, null_text="NA")
        assert sorted(back.collect()) == sorted(df.collect())


def test_anova_and_scaling_on_records(spark, odd):
    import numpy as np

    m = PJ.people_feature_matrix(spark, odd).collect()
    X = np.array([r["features"] for r in m])
    y = np.array([r["label"] for r in m])
    got = {r["feature"]: r["f_score"] for r in PJ.people_anova_f(spark, odd).collect()}
    for j, name in enumerate(PJ.FEATURES):
        groups = [X[y == c, j] for c in np.unique(y)]
        mean = X[:, j].mean()
        ssb = sum(len(g) * (g.mean() - mean) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        k, n = len(groups), len(y)
        want = None if ssw == 0 else (ssb / (k - 1)) / (ssw / (n - k))
        assert (got[name] is None) == (want is None) and (want is None or got[name] == pytest.approx(want, rel=1e-9))
    top = [r["feature"] for r in PJ.people_select_k_best(spark, odd).orderBy("rank").collect()]
    assert top == sorted(got, key=lambda f: (got[f] is None, -(got[f] or 0), f))[:10]
    mm = np.array([r["features"] for r in PJ.people_minmax_scale(spark, odd).orderBy("person_id").collect()])
    Xs = np.array([r["features"] for r in sorted(m, key=lambda r: r["person_id"])])
    span = Xs.max(0) - Xs.min(0)
    want = np.where(span == 0, 0.0, (Xs - Xs.min(0)) / np.where(span == 0, 1, span))
    assert np.allclose(mm, want)
    st = np.array([r["features"] for r in PJ.people_standard_scale(spark, odd).orderBy("person_id").collect()])
    sd = Xs.std(0)
    assert np.allclose(st, np.where(sd == 0, 0.0, (Xs - Xs.mean(0)) / np.where(sd == 0, 1, sd)))
