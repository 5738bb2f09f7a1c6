"""Jobs whose result SQL can state, compared with DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import rows_of
from marlin.plans import experiment_jobs, passenger_jobs, people_jobs, wine_jobs

CASES = [
    (passenger_jobs, n) for n in (
        "survival_by_sex", "survival_by_class_sex", "survival_by_person_type", "survival_by_family",
        "survival_by_age_group_class", "survivor_label_counts", "survival_by_embarked", "deck_counts", "passenger_cross_counts",
        "passenger_column_stats", "survival_age_trend",
    )
] + [
    (wine_jobs, n) for n in ("wine_quality_counts", "wine_quality_group_summary", "wine_summary", "wine_summary_curve")
] + [
    (experiment_jobs, n) for n in ("chopstick_mean_efficiency", "best_chopstick_length", "stroop_descriptives", "stroop_row_ids")
] + [(people_jobs, n) for n in ("people_class_balance", "people_first_rows")]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, folder, module, name):
    d = os.path.join(data_root, folder)
    got = getattr(module, name)(spark, d).collect()
    want = duck(d, getattr(module, name.upper() + "_SQL"))
    assert rows_of(got) == rows_of(want)
