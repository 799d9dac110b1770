"""Typed access to JSON documents held as VARIANT values.

Paths use Spark's JSON-path syntax; keys with hyphens are quoted, as in
``$.v.jobs[0]['owner-dashboard']``.  Every accessor is lenient: a missing
key, a JSON null or a value of another type gives SQL NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unknown to every text; one for the process, so that equal parsing steps stay equal plans.
END_MARKER = uuid.uuid4().hex


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_values(text) -> Column:
    """Array of the parsed value, or empty when the text is not exactly one valid JSON value in valid UTF-8.

    A repeated key or a leading-zero number makes the text invalid.  The
    parser ignores what follows the first value, so the text is parsed as the
    first of two elements; whatever ends early, or adds an element, moves the
    marker from its place, and no text can imitate a marker it does not know.
    """
    text = _col(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))
    whole = F.filter(F.array(F.when(F.is_valid_utf8(text), pair)), lambda v: F.try_variant_get(v, "$[1]", "string") == END_MARKER)
    return F.transform(whole, lambda v: F.try_variant_get(v, "$[0]", "variant"))


def parse_strict(text) -> Column:
    """The value of ``valid_values``, or NULL."""
    return F.get(valid_values(text), F.lit(0))


def with_valid(df: DataFrame, text: str, name: str) -> DataFrame:
    """The rows of ``df`` whose ``text`` is valid JSON, with its value as ``name``.

    A generator gives the value, because the optimizer would repeat a plain
    column's parsing in every filter on it.
    """
    return df.select("*", F.explode(valid_values(text)).alias(name))


def get(v, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(_col(v), path, type_)


def array_at(v, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when missing or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def absent(v, path: str) -> Column:
    """True when ``path`` is missing or holds JSON null."""
    value = F.try_variant_get(_col(v), path, "variant")
    return value.isNull() | F.is_variant_null(value)


def value_kind(v, path: str) -> Column:
    """Type name of the JSON value at ``path`` (for example STRING or BIGINT)."""
    return F.schema_of_variant(F.try_variant_get(_col(v), path, "variant"))


def instant_utc(v, path: str = "$.time") -> Column:
    """A JSON time as UTC wall-clock: a number is epoch seconds, a string is ISO 8601 with zone."""
    return F.try_variant_get(_col(v), path, "timestamp").cast("timestamp_ntz")


def to_zone(utc_wall_clock, zone: str) -> Column:
    """Move a UTC wall-clock value to the wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(utc_wall_clock))


def count_in_text(v, literal: str) -> Column:
    """Occurrences of ``literal`` in the JSON text of a document (keys sorted, no spaces).

    Counting a separator such as ``},{`` estimates array sizes from text, but
    the same characters inside a string value are counted too; prefer
    ``F.size(array_at(...))`` when the array itself is at hand.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)
    return F.regexp_count(F.to_json(_col(v)), F.lit(pattern))
