"""Normalisation of free-text category values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(col) -> Column:
    """Lower-cased text without white space at its ends; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c, F.lit(" \t\n\r\f\v")))


def or_unknown(col) -> Column:
    return F.coalesce(col, F.lit("unknown"))


def json_object(col) -> Column:
    """The JSON object in a text as a VARIANT; NULL for anything else, text after the object included.

    The parser stops at the end of a value, so the text is parsed inside a list
    and inside an object: nothing that follows the value suits both.  Objects
    that repeat a key are NULL, since their values are ambiguous.
    """
    c = F.col(col) if isinstance(col, str) else col
    listed = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    boxed = F.try_parse_json(F.concat(F.lit('{"value":'), c, F.lit("}")))
    found = F.try_variant_get(boxed, "$.value", "variant")
    return F.when(listed.isNotNull() & F.schema_of_variant(found).startswith("OBJECT"), found)


def json_text(found: Column, key: str) -> Column:
    """The text under a top-level ``key`` of a VARIANT object; NULL where the value is of another type."""
    value = F.try_variant_get(found, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(found, f"$.{key}", "string"))
