"""Tolerant reading of station status JSON.

Feeds spell counts as numbers or text and flags as 1/0, true/false, "1"/"0" or
"TRUE"/"False".  These helpers turn them into 64-bit integers or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Flag spellings, compared after lower-casing and without trimming.
TRUE_SPELLINGS = ("1", "true")
FALSE_SPELLINGS = ("0", "false")


def safe_long(text: Column) -> Column:
    """An optionally signed digit string as a 64-bit integer, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def tolerant_flag(text: Column) -> Column:
    """1 for '1'/'true', 0 for '0'/'false' in any case, else NULL."""
    low = F.lower(text)
    return (
        F.when(low.isin(*TRUE_SPELLINGS), F.lit(1).cast("bigint"))
        .when(low.isin(*FALSE_SPELLINGS), F.lit(0).cast("bigint"))
    )


def is_json(doc: Column) -> Column:
    """Whether a text is one valid JSON document, with nothing after it.

    JSON readers stop at the end of the first value, so the text is read as
    an element of an array that has one more element behind it."""
    last = "end of document"
    elements = F.from_json(F.concat(F.lit("["), doc, F.lit(f',"{last}"]')), "array<string>")
    return F.coalesce((F.size(elements) == 2) & (F.get(elements, 1) == last), F.lit(False))


def json_scalar_texts(doc: Column, fields: list[str]) -> dict[str, Column]:
    """Text of each top-level scalar field of a JSON object document.

    Numbers keep their written form, booleans become 'true'/'false'.  A field
    that is absent, JSON null, an object or an array gives NULL, and so does
    every field when the document is not valid JSON.

    The document is parsed once into a struct of strings, where objects and
    arrays come back as their JSON text.  Only a text starting with '{' or
    '[' can be such a value (or a string that merely starts that way), so the
    costlier variant look-up that tells them apart runs for those rows only.
    Use ``with_json_scalars`` to compute the parses once per row.
    """
    return _scalar_texts(F.from_json(doc, _string_schema(fields)), F.try_parse_json(doc), is_json(doc), fields)


def _string_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _scalar_texts(texts: Column, variant: Column, valid: Column, fields: list[str]) -> dict[str, Column]:
    out = {}
    for f in fields:
        text = texts[f]
        suspicious = text.startswith("{") | text.startswith("[")
        kind = F.schema_of_variant(F.variant_get(variant, f"$.{f}", "variant"))
        nested = F.when(suspicious, kind.startswith("OBJECT") | kind.startswith("ARRAY")).otherwise(F.lit(False))
        out[f] = F.when(valid & ~F.coalesce(nested, F.lit(True)), text)
    return out


def with_json_scalars(df: DataFrame, doc: str, fields: list[str], prefix: str = "__json") -> tuple[DataFrame, dict[str, Column]]:
    """Add the parses of ``doc`` as columns (so each runs once per row)
    and return the frame with the text column of each field."""
    parsed = df.withColumns(
        {
            f"{prefix}_texts": F.from_json(F.col(doc), _string_schema(fields)),
            f"{prefix}_variant": F.try_parse_json(F.col(doc)),
            f"{prefix}_valid": is_json(F.col(doc)),
        }
    )
    return parsed, _scalar_texts(*(F.col(f"{prefix}_{c}") for c in ("texts", "variant", "valid")), fields)
