"""Keyed personnel records: typing, whole-record patches, removals, flags.

Records arrive as text with a sentinel for missing values. Patching is an
upsert by key: the newest patch per key is chosen by one aggregate, then
records without a winning patch are kept by an anti join and the winners are
appended. With adaptive execution the (usually small) patch side is broadcast,
so the record table itself is not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marlin.functions.columns import missing_text, whole_number

PAYMENT_COLUMNS = (
    "salary", "deferral_payments", "bonus", "expenses", "loan_advances", "other",
    "director_fees", "deferred_income", "long_term_incentive", "total_payments",
)
STOCK_COLUMNS = ("exercised_stock_options", "restricted_stock", "restricted_stock_deferred", "total_stock_value")
MAIL_COLUMNS = (
    "to_messages", "from_messages", "from_poi_to_this_person", "from_this_person_to_poi", "shared_receipt_with_poi",
)
NUMERIC_COLUMNS = PAYMENT_COLUMNS + STOCK_COLUMNS + MAIL_COLUMNS
PAYMENT_PARTS = PAYMENT_COLUMNS[:-1]
STOCK_PARTS = STOCK_COLUMNS[:-1]
RECORD_COLUMNS = ("person_id", "unit", "name") + NUMERIC_COLUMNS + ("poi", "email_address")


def type_records(df: DataFrame, sentinel: str = "NaN") -> DataFrame:
    """Numbers as bigint and the sentinel (or empty text) as NULL, in a fixed column order."""
    return df.select(
        F.col("person_id").cast("bigint"),
        F.col("unit").cast("string"),
        F.col("name").cast("string"),
        *[whole_number(c, sentinel).alias(c) for c in NUMERIC_COLUMNS],
        F.col("poi").cast("boolean"),
        missing_text("email_address", sentinel).alias("email_address"),
    )


def latest_patches(patches: DataFrame, key: str = "person_id") -> DataFrame:
    """The winning patch per key: latest patched_at, ties to the greatest patch_id."""
    typed = patches.dropDuplicates(["patch_id"])
    order = F.struct("patched_at", "patch_id")
    rec = F.struct(*[F.col(c) for c in RECORD_COLUMNS])
    winners = typed.groupBy(key).agg(F.max_by(rec, order).alias("r"))
    return type_records(winners.select("r.*"))


def patch_records(records: DataFrame, patches: DataFrame, key: str = "person_id") -> DataFrame:
    """Replace whole records by key with their newest patch; insert new keys. Adds ``patched``."""
    winners = latest_patches(patches, key)
    kept = records.join(winners.select(key), key, "left_anti").withColumn("patched", F.lit(False))
    return kept.unionByName(winners.withColumn("patched", F.lit(True)))


def remove_non_persons(records: DataFrame, totals: Sequence[str] = ("TOTAL",), business_prefix: str = "THE ") -> DataFrame:
    """Drop grand totals, businesses and records whose numeric fields are all missing."""
    name = F.upper(F.trim("name"))
    is_total = name.isin(*[t.upper() for t in totals])
    is_business = name.startswith(business_prefix.upper())
    all_missing = F.lit(True)
    for c in NUMERIC_COLUMNS:
        all_missing = all_missing & F.col(c).isNull()
    keep = ~F.coalesce(is_total | is_business, F.lit(False)) & ~all_missing
    return records.where(keep)


def audit_totals(records: DataFrame, totals: Sequence[str] = ("TOTAL",), business_prefix: str = "THE ") -> DataFrame:
    """(person_id, rule, item, stated, expected) for every stated amount that differs from the sum it should be.

    Rule 'parts' compares the two totals of each record with their components. Rule 'unit' compares each amount of a unit's
    grand total with the sum over the unit's persons. Missing amounts count as 0. Only one row of sums per unit is joined.
    """
    amount = lambda c: F.coalesce(F.col(c), F.lit(0))
    name = F.upper(F.trim("name"))
    is_total = name.isin(*[t.upper() for t in totals])

    def differing(rows: DataFrame, rule: str, expected: dict) -> DataFrame:
        checks = [F.struct(F.lit(c).alias("item"), F.col(c).alias("stated"), e.alias("expected")) for c, e in expected.items()]
        found = rows.select("person_id", F.lit(rule).alias("rule"), F.inline(F.array(*checks)))
        return found.where(amount("stated") != F.col("expected"))

    parts = {"total_payments": PAYMENT_PARTS, "total_stock_value": STOCK_PARTS}
    by_parts = differing(records, "parts", {c: sum((amount(p) for p in of[1:]), amount(of[0])) for c, of in parts.items()})
    amounts = PAYMENT_COLUMNS + STOCK_COLUMNS
    persons = records.where(~(is_total | name.startswith(business_prefix.upper())))
    sums = persons.groupBy(F.col("unit").alias("__unit")).agg(*[F.sum(c).alias(f"__{c}") for c in amounts])
    stated = records.where(is_total).join(sums, F.col("unit") == F.col("__unit"), "left")
    return by_parts.unionByName(differing(stated, "unit", {c: amount(f"__{c}") for c in amounts}))


def remove_keys(records: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Drop the records whose key is listed; listed keys that match nothing are ignored."""
    return records.join(keys.select(key).distinct(), key, "left_anti")


def flag_watchlist(records: DataFrame, watchlist: DataFrame) -> DataFrame:
    """on_watchlist and watch_flag per record, matching trimmed lower-case addresses."""
    addr = F.lower(F.trim("address"))
    entries = (
        watchlist.where(F.col("address").isNotNull())
        .groupBy(addr.alias("addr"))
        .agg(F.max(F.lower(F.trim("flag")) == "y").alias("any_y"))
    )
    people = records.select("person_id", F.lower(F.trim("email_address")).alias("addr"))
    joined = people.join(entries, "addr", "left")
    on = F.col("any_y").isNotNull()
    return joined.select(
        "person_id",
        on.alias("on_watchlist"),
        F.when(F.col("any_y"), F.lit("y")).when(on, F.lit("n")).alias("watch_flag"),
    )
