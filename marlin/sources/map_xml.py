"""Map extracts stored one XML element per row.

Each row holds one ``<node>``, ``<way>`` or ``<relation>`` with its ``<tag>``,
``<nd>`` and ``<member>`` children. Parsing uses Spark's built-in
``from_xml`` with an explicit schema: it runs in the JVM, keeps every value as
text (blanks and case intact, entities decoded), and puts rows that are not
well-formed XML into a corrupt-record field instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marlin.functions.columns import iso_timestamp

CORRUPT = "_corrupt_record"
KINDS = ("node", "way", "relation")

_S = T.StringType()
TAG_TYPE = T.StructType([T.StructField("_k", _S), T.StructField("_v", _S)])
ND_TYPE = T.StructType([T.StructField("_ref", _S)])
MEMBER_TYPE = T.StructType(
    [T.StructField("_type", _S), T.StructField("_ref", _S), T.StructField("_role", _S)]
)
ATTRIBUTES = ("id", "lat", "lon", "version", "timestamp", "changeset", "uid", "user")

ELEMENT_SCHEMA = T.StructType(
    [T.StructField("_" + a, _S) for a in ATTRIBUTES]
    + [
        T.StructField("tag", T.ArrayType(TAG_TYPE)),
        T.StructField("nd", T.ArrayType(ND_TYPE)),
        T.StructField("member", T.ArrayType(MEMBER_TYPE)),
        T.StructField(CORRUPT, _S),
    ]
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    # keep leading and trailing blanks of values exactly as written
    "ignoreSurroundingSpaces": "false",
    # no text stands for NULL: an empty attribute stays an empty string
    "nullValue": "\u0000",
}

ROOT_NAME = r"^\s*<([A-Za-z_][A-Za-z0-9_.:-]*)"


def parse_elements(raw: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Add ``kind`` (root element name), ``well_formed`` and the parsed struct ``e``.

    The parse is emitted through a one-element generator so that filters on
    its result stay above it: the optimizer would otherwise copy ``from_xml``
    into every pushed-down predicate and parse each row more than once.
    """
    parsed = F.from_xml(F.col(xml_col), ELEMENT_SCHEMA, XML_OPTIONS)
    kind = F.regexp_extract(F.col(xml_col), ROOT_NAME, 1)
    return raw.select(
        "*",
        F.when(kind != "", kind).alias("kind"),
        F.explode(F.array(parsed)).alias("e"),
    ).withColumn(
        "well_formed",
        F.col("e").isNotNull() & F.col(f"e.{CORRUPT}").isNull() & F.col("kind").isNotNull(),
    )


def attr(name: str) -> Column:
    """Raw text of an attribute of the parsed element."""
    return F.col(f"e._{name}")


def typed_attributes() -> dict[str, Column]:
    """Attributes cast to their types; absent, empty or uncastable give NULL."""
    return {
        "id": attr("id").try_cast("bigint"),
        "lat": attr("lat").try_cast("double"),
        "lon": attr("lon").try_cast("double"),
        "user": attr("user"),
        "uid": attr("uid").try_cast("bigint"),
        "version": attr("version").try_cast("int"),
        "changeset": attr("changeset").try_cast("bigint"),
        "timestamp": iso_timestamp(attr("timestamp")),
    }


def tags_of(e: str = "e") -> Column:
    """The element's tag children as an array, empty when there are none."""
    return F.coalesce(F.col(f"{e}.tag"), F.array().cast(T.ArrayType(TAG_TYPE)))


def nds_of(e: str = "e") -> Column:
    return F.coalesce(F.col(f"{e}.nd"), F.array().cast(T.ArrayType(ND_TYPE)))


def members_of(e: str = "e") -> Column:
    return F.coalesce(F.col(f"{e}.member"), F.array().cast(T.ArrayType(MEMBER_TYPE)))
