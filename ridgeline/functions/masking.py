"""Pseudonyms for values a partner may not see in clear."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def redact(value) -> Column:
    """'REDACTED (<md5 hex of the UTF-8 text>)'; NULL stays NULL.

    Unsalted MD5 is a stable pseudonym, not protection against guessing.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("REDACTED ("), F.md5(value), F.lit(")"))
