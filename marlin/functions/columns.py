"""Column expressions used across jobs: parsing, recoding, ratios, labels.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation with no Python on the row path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """A column whose name may hold dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_number(c, sentinel: str = "NaN") -> Column:
    """Text holding an optionally signed whole number as a bigint.

    Blanks are trimmed. The sentinel (any case), empty text and anything that
    is not a whole number become NULL.
    """
    t = F.trim(col_of(c))
    return (
        F.when(F.lower(t) == sentinel.lower(), F.lit(None))
        .when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def missing_text(c, sentinel: str = "NaN") -> Column:
    """Text with the sentinel (any case) or empty text turned into NULL; all other text stays as it is, blanks included."""
    c = col_of(c)
    return F.when((F.lower(c) == sentinel.lower()) | (c == ""), F.lit(None)).otherwise(c)


def iso_timestamp(c) -> Column:
    """ISO 8601 text as a timestamp, read as UTC when it names no zone.

    A date alone means midnight UTC. Text that does not parse gives NULL.
    """
    t = F.trim(col_of(c))
    fixed = (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), t)
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return fixed.try_cast("timestamp")


def safe_ratio(num, den) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def safe_fraction(num, den) -> Column:
    """Part over whole by true division, 0 when it is undefined."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def zero_if_missing(c) -> Column:
    """A double with NULL, NaN and infinities as 0."""
    d = col_of(c).cast("double")
    bad = d.isNull() | F.isnan(d) | (F.abs(d) == float("inf"))
    return F.when(bad, F.lit(0.0)).otherwise(d)


def right_closed_cut(c, edges: Sequence[float], labels: Sequence[str], include_lowest: bool = False) -> Column:
    """Label of the right-closed bin (edges[i], edges[i+1]] holding c.

    Values above the highest edge, NULL, or at or below the lowest edge give
    NULL; with include_lowest the lowest edge itself falls in the first bin.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    c = col_of(c)
    expr = None
    for i, (lo, hi, lab) in enumerate(zip(edges[:-1], edges[1:], labels)):
        low_ok = (c >= F.lit(lo)) if (include_lowest and i == 0) else (c > F.lit(lo))
        cond = low_ok & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit(None).cast("string"))


def interval_labels(edges: Sequence[float]) -> list[str]:
    """'(a,b]' labels of right-closed bins, numbers written without '.0'."""

    def fmt(x):
        return str(int(x)) if float(x).is_integer() else str(x)

    return [f"({fmt(a)},{fmt(b)}]" for a, b in zip(edges[:-1], edges[1:])]


def age_band(c, width: int = 5, top: int = 60, missing: str = "N/A") -> Column:
    """'a-b' band of the given width, 'top+' at or above top, missing label for NULL."""
    c = col_of(c)
    lo = (F.floor(c / width) * width).cast("int")
    return (
        F.when(c.isNull(), F.lit(missing))
        .when(c >= top, F.lit(f"{top}+"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + width - 1).cast("string")))
    )


def age_band_ordinal(c, width: int = 5, top: int = 60) -> Column:
    """1 for the first band, top // width + 1 for 'top+', one more for missing."""
    c = col_of(c)
    n_bands = top // width
    return (
        F.when(c.isNull(), F.lit(n_bands + 2))
        .when(c >= top, F.lit(n_bands + 1))
        .otherwise((F.floor(c / width) + 1).cast("int"))
    )


def map_values(c, mapping: Mapping, default=None) -> Column:
    """Look a code up in a literal map; unmapped codes give default."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), col_of(c))
    return looked if default is None else F.coalesce(looked, F.lit(default))


def override_category(base, number, threshold, label: str) -> Column:
    """label when number < threshold, else the base value (missing number keeps base)."""
    return F.when(col_of(number) < threshold, F.lit(label)).otherwise(col_of(base))


def flag_by_sum(cols: Sequence, positive: str, zero: str) -> Column:
    """positive when the sum of cols is above 0, zero when it is exactly 0."""
    s = None
    for c in cols:
        s = col_of(c) if s is None else s + col_of(c)
    return F.when(s > 0, F.lit(positive)).when(s == 0, F.lit(zero))


def first_letter(c) -> Column:
    """First character, NULL for NULL or empty text."""
    c = col_of(c)
    return F.when(F.length(c) > 0, F.substring(c, 1, 1))


def last_token(c) -> Column:
    """Last run of non-blank characters, trailing blanks ignored; NULL if none."""
    tok = F.regexp_extract(col_of(c), r"(\S+)\s*\z", 1)
    return F.when(tok != "", tok)


def percent_label(share) -> Column:
    """A share as a percent with two decimals, rounded half up: '38.46%'."""
    return F.format_string("%.2f%%", F.round(col_of(share) * 100, 2))


def level_ordinal(c, levels: Sequence[str]) -> Column:
    """Position of c in an explicit list of levels, from 1; NULL if absent."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col_of(c))
    return F.when(pos > 0, pos.cast("int"))


def seeded_unit(seed: int, *keys) -> Column:
    """A uniform number in [0, 1) fixed by seed and key, whatever the partitioning."""
    h = F.xxhash64(F.lit(int(seed)), *[col_of(k) for k in keys])
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
