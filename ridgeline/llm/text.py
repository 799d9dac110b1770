"""Words and word shingles of texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits; null and empty texts have none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def explode_shingles(df: DataFrame, text: str, *keys: str, length: int = SHINGLE_WORDS) -> DataFrame:
    """``keys`` and the hash of every run of ``length`` words; texts with fewer words give no row."""
    listed = df.select(*keys, words(F.col(text)).alias("word"))
    starts = F.when(F.size("word") >= length, F.sequence(F.lit(0), F.size("word") - length))
    return listed.select(*keys, "word", F.explode(starts).alias("at")).select(
        *keys, F.xxhash64(*(F.col("word")[F.col("at") + i] for i in range(length))).alias("shingle"))

