"""Strict reading of stored API responses.

A body is parsed once into a variant, which keeps each value's JSON type: a
name given as a number stays a number and is not taken for text.  Members are
then read by path, so one odd list element does not affect the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(body: Column) -> Column:
    """The body as a variant; NULL unless it is exactly one JSON value.

    The variant parser stops at the end of the first value.  So the body is read as
    the first element of a list whose second one is a hash of the body: text after
    the value would close the list early or push the hash away."""
    mark = F.xxhash64(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    # The lambda's argument is the parsed pair, so each body is parsed once.
    return F.transform(F.array(pair), lambda p: F.when(member(p, "$[1]", "bigint") == mark, member(p, "$[0]")))[0]


def is_bad_json(body: Column) -> Column:
    """True when a body is present but does not parse as JSON."""
    return body.isNotNull() & parse_body(body).isNull()


def member(value: Column, path: str, kind: str = "variant") -> Column:
    """The member at a path; NULL if it is missing or of another type."""
    return F.try_variant_get(value, path, kind)


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def text_member(value: Column, path: str = "$") -> Column:
    """A member that is a JSON string; NULL for numbers and anything else."""
    return F.when(F.schema_of_variant(member(value, path)) == "STRING", member(value, path, "string"))


def list_member(value: Column, path: str, kind: str = "variant") -> Column:
    """A list member as an array of elements of one ``kind``.  A single object
    counts as a list of one; anything else gives NULL."""
    single = F.when(is_object(member(value, path)), F.array(member(value, path, kind)))
    return F.coalesce(member(value, path, f"array<{kind}>"), single)


def digits_member(value: Column, path: str = "$") -> Column:
    """A member that is a JSON integer or a string, as text; NULL for anything
    else, such as 5.0."""
    found = member(value, path)
    return F.when(F.schema_of_variant(found).isin("BIGINT", "STRING"), member(value, path, "string"))


def digits_to_long(value: Column) -> Column:
    """A counter given as a JSON integer or a string of ASCII digits, as
    BIGINT; NULL for anything else ('', 'n/a', '-', fractions, overflow)."""
    return F.when(value.rlike(r"^[0-9]+$"), value.try_cast("bigint"))


def digits_to_int(value: Column) -> Column:
    return F.when(value.rlike(r"^[0-9]+$"), value.try_cast("int"))
