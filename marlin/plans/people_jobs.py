"""Personnel-record jobs: load, patch, clean, derive features, score the watchlist.

The record preparation chain is load → patch → remove non-persons → message
fractions; each later job starts from that cleaned dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlin.functions.columns import safe_fraction
from marlin.operators import features as FE
from marlin.operators import records as R
from marlin.operators.aggregate import class_balance, missing_profile
from marlin.operators.metrics import confusion_metrics
from marlin.session import run_dir, write_table
from marlin.sources.tables import read_table

# Classifier inputs, ordered by name: the nineteen numeric fields and the two fractions.
FEATURES = (
    "bonus", "deferral_payments", "deferred_income", "director_fees", "exercised_stock_options", "expenses",
    "fraction_from_poi", "fraction_to_poi", "from_messages", "from_poi_to_this_person", "from_this_person_to_poi",
    "loan_advances", "long_term_incentive", "other", "restricted_stock", "restricted_stock_deferred", "salary",
    "shared_receipt_with_poi", "to_messages", "total_payments", "total_stock_value",
)


def loaded_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.type_records(read_table(spark, data_dir, "people"))


def people_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records, written as a table and read back."""
    return write_table(loaded_people(spark, data_dir), run_dir(spark, "people_load"))


def people_audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose totals differ from their parts, and units whose grand total differs from the sum of their people."""
    return R.audit_totals(loaded_people(spark, data_dir))


def people_patch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.patch_records(loaded_people(spark, data_dir), read_table(spark, data_dir, "record_patches"))


def people_remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.remove_non_persons(people_patch_records(spark, data_dir)).drop("patched")


def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons only, with the two message fractions added."""
    return people_remove_outliers(spark, data_dir).withColumns(
        {
            "fraction_from_poi": safe_fraction("from_poi_to_this_person", "to_messages"),
            "fraction_to_poi": safe_fraction("from_this_person_to_poi", "from_messages"),
        }
    )


def people_clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned dataset, written as a table and read back."""
    return write_table(clean_dataset(spark, data_dir), run_dir(spark, "people_clean_dataset"))


def with_totals(df: DataFrame) -> DataFrame:
    return FE.add_sums(
        df,
        {
            "total_poi_interaction": ["shared_receipt_with_poi", "from_this_person_to_poi", "from_poi_to_this_person"],
            "total_compensation": ["total_payments", "total_stock_value"],
        },
    )


def people_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_totals(clean_dataset(spark, data_dir)).select("person_id", "total_poi_interaction", "total_compensation")


def people_component_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_totals(clean_dataset(spark, data_dir))
    parts = R.PAYMENT_PARTS + R.STOCK_PARTS
    specs = [(f"{p}_total_compensation_ratio", p, "total_compensation") for p in parts]
    specs += [(f"{p}_total_pay_ratio", p, "total_payments") for p in R.PAYMENT_PARTS]
    specs += [(f"{p}_total_stock_ratio", p, "total_stock_value") for p in R.STOCK_PARTS]
    return FE.add_ratios(df, specs).select("person_id", *[s[0] for s in specs])


def people_interaction_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_totals(clean_dataset(spark, data_dir))
    df = FE.add_sums(df, {"total_active_poi_interaction": ["from_this_person_to_poi", "from_poi_to_this_person"]})
    specs = [
        ("shared_receipt_with_poi_total_poi_int_ratio", "shared_receipt_with_poi", "total_poi_interaction"),
        ("from_this_person_to_poi_total_poi_int_ratio", "from_this_person_to_poi", "total_poi_interaction"),
        ("from_poi_to_this_person_total_poi_int_ratio", "from_poi_to_this_person", "total_poi_interaction"),
    ]
    active = [
        ("from_poi_total_active_poi_ratio", "from_poi_to_this_person", "total_active_poi_interaction"),
        ("to_poi_total_active_poi_ratio", "from_this_person_to_poi", "total_active_poi_interaction"),
        ("to_messages_to_poi_ratio", "from_this_person_to_poi", "to_messages"),
        ("from_messages_from_poi_ratio", "from_poi_to_this_person", "from_messages"),
        ("shared_poi_from_messages_ratio", "shared_receipt_with_poi", "from_messages"),
    ]
    out = FE.add_ratios(df, specs + active)
    return out.select("person_id", *[s[0] for s in specs], "total_active_poi_interaction", *[s[0] for s in active])


def people_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = R.PAYMENT_PARTS + R.STOCK_PARTS
    out = FE.add_squares(clean_dataset(spark, data_dir), parts)
    return out.select("person_id", *[f"{p}_squared" for p in parts])


def feature_matrix(clean: DataFrame) -> DataFrame:
    """(person_id, label, features): 21 features, NULL as 0, all-zero rows dropped."""
    out = clean.select(
        "person_id",
        F.when(F.col("poi"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        FE.feature_array(FEATURES).alias("features"),
    )
    return FE.drop_zero_rows(out, "features", "all")


def people_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_matrix(clean_dataset(spark, data_dir))


def people_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.minmax_scale(people_feature_matrix(spark, data_dir))


def people_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.standard_scale(people_feature_matrix(spark, data_dir))


def people_anova_f(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.anova_f_dense(people_feature_matrix(spark, data_dir), FEATURES)


def people_select_k_best(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return FE.select_k_best(people_anova_f(spark, data_dir), k)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.class_weights(people_feature_matrix(spark, data_dir))


def people_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance of each principal component of the min-max scaled features."""
    eig = FE.covariance_spectrum(people_minmax_scale(spark, data_dir))
    total = float(eig.sum())
    rows, cum = [], 0.0
    for i, v in enumerate(eig):
        ratio = float(v) / total if total > 0 else 0.0
        cum += ratio
        rows.append((i + 1, float(v), ratio, cum))
    return spark.createDataFrame(
        rows, "component int, explained_variance double, explained_variance_ratio double, cumulative_ratio double"
    )


def people_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_profile(loaded_people(spark, data_dir))


def people_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance(read_table(spark, data_dir, "people"), "poi")


def people_first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return loaded_people(spark, data_dir).select("person_id", "name", "poi").orderBy("person_id").limit(n)


def watchlist_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flag_watchlist(loaded_people(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def watchlist_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist's 'y' flag scored as a predictor of poi over the cleaned dataset."""
    flags = watchlist_flags(spark, data_dir)
    scored = clean_dataset(spark, data_dir).join(flags, "person_id", "left").select(
        F.coalesce(F.col("watch_flag") == "y", F.lit(False)).alias("pred"),
        F.coalesce(F.col("poi"), F.lit(False)).alias("truth"),
    )
    return confusion_metrics(scored, "pred", "truth")


EXPORT_COLUMNS = ("person_id", "name", "poi") + R.NUMERIC_COLUMNS + ("email_address", "fraction_from_poi", "fraction_to_poi")


#: Spark trims CSV values unless told otherwise.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str, columns=EXPORT_COLUMNS, null_text: str = "NaN") -> DataFrame:
    """Write a UTF-8 CSV folder with a header in a fixed column order; return it read back as text."""
    df.select(*columns).write.mode("overwrite").option("header", True).option("nullValue", null_text).option(
        "encoding", "UTF-8"
    ).option("escape", '"').options(**KEEP_BLANKS).csv(path)
    schema = ", ".join(f"`{c}` string" for c in columns)
    return df.sparkSession.read.schema(schema).option("header", True).option("escape", '"').option(
        "nullValue", "\u0000"
    ).options(**KEEP_BLANKS).csv(path)


def people_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_csv(clean_dataset(spark, data_dir), run_dir(spark, "people_export_csv"))


def people_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned dataset written as keyed JSON-lines records (label first) and read back typed."""
    from pyspark.sql import types as T

    from marlin.sources.files import read_keyed_records, write_keyed_records

    clean = clean_dataset(spark, data_dir)
    fields = [c for c in clean.columns if c not in ("person_id", "poi")]
    path = run_dir(spark, "people_keyed_records")
    write_keyed_records(clean, path, "person_id", "poi", fields)
    schema = T.StructType([clean.schema["person_id"], clean.schema["poi"]] + [clean.schema[c] for c in fields])
    return read_keyed_records(spark, path, schema)


def people_tree_importances(spark: SparkSession, data_dir: str, n_trees: int = 500, seed: int = 42) -> DataFrame:
    """Randomised-tree impurity importances, ranked; ``selected`` marks the top ten."""
    from marlin.operators.models import tree_importances

    imp = tree_importances(people_feature_matrix(spark, data_dir), FEATURES, n_trees=n_trees, seed=seed)
    rows = sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame(
        [(i + 1, name, float(v), i < 10) for i, (name, v) in enumerate(rows)],
        "rank int, feature string, importance double, selected boolean",
    )


# SQL (DuckDB dialect) stating what the simpler record jobs return.
PEOPLE_CLASS_BALANCE_SQL = """
SELECT COUNT(*) AS n_records, COUNT(*) FILTER (WHERE poi) AS n_poi,
       COUNT(*) FILTER (WHERE poi IS NOT TRUE) AS n_other FROM people
"""
PEOPLE_FIRST_ROWS_SQL = "SELECT person_id, name, poi FROM people ORDER BY person_id LIMIT 10"
