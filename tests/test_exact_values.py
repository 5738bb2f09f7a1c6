"""Values at the edges of rules: blanks, bin edges, absent attributes, comments. All rows are made up."""

from __future__ import annotations

from marlin.functions.columns import missing_text
from marlin.operators import mapdata as M
from marlin.operators.describe import histogram
from marlin.operators.splits import stratified_splits
from marlin.plans.people_jobs import export_csv
from marlin.session import run_dir


def test_values_on_bin_edges_stay_in_the_bin_they_start(spark):
    values = [k / 10 for k in range(1, 101)]
    long = spark.createDataFrame([("a", v) for v in values], "name string, value double")
    rows = histogram(long, "name", "value", {"a": 33}).collect()
    for r in rows:
        last = r.bin == 32
        assert r.n == sum(r.bin_start <= v and (last or v < r.bin_end) for v in values)


def test_blank_text_is_not_missing(spark):
    rows = spark.createDataFrame([("nan",), ("",), (" ",), (" NaN ",), (" a b ",)], "v string")
    assert [r[0] for r in rows.select(missing_text("v")).collect()] == [None, None, " ", " NaN ", " a b "]


def test_exported_blanks_survive(spark):
    frame = spark.createDataFrame([(1, "  padded name "), (2, None)], "id int, name string")
    back = export_csv(frame, run_dir(spark, "test"), ("id", "name")).collect()
    assert sorted(r["name"] for r in back) == ["  padded name ", "NaN"]


def test_elements_inside_comments_do_not_count(spark):
    xml = '<node id="1" version="1"><!-- <tag k="a" v="b"/> --><tag k="c" v="d"/></node>'
    raw = spark.createDataFrame([("x", 1, xml)], "extract string, line_no long, xml string")
    assert {r.element: r.n for r in M.element_name_counts(raw).collect()} == {"node": 1, "tag": 1}


def test_alias_names_without_value_or_key_stay(spark):
    tags = '<tag k="name" v="B"/><tag k="name:en"/><tag v="lone"/>'
    raw = spark.createDataFrame([("x", 1, f'<node id="1" version="1">{tags}</node>')], "extract string, line_no long, xml string")
    assert {(r.k, r.v) for r in M.dedupe_alias_names(M.current_elements(raw)).collect()} == {("name", "B"), ("name:en", None), (None, "lone")}


def test_stratified_splits_have_exact_sizes(spark):
    data = spark.range(3000).selectExpr("id AS key", "cast(id % 10 = 0 AS double) AS label")
    counts = stratified_splits(data, "key", "label", 200, 0.1, 3).groupBy("split_id", "label").count().collect()
    assert len(counts) == 400 and {(r.label, r["count"]) for r in counts} == {(0.0, 270), (1.0, 30)}
