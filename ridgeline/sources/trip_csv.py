"""Parsing trip CSV lines into the 16-column wide trips layout, on the JVM.

A ``Dialect`` says how the files are written.  Unless it says otherwise, lines
have no header and are split at commas outside double quotes; inside quotes
``""`` is one quote; outside quotes ``\\,`` is a literal comma.  An empty field,
quoted or not, is NULL.  Strings keep their spaces; numbers and times ignore
surrounding white space.  Times are ``YYYY-MM-DD HH:MM:SS[.fraction]`` or
``M/D/YYYY HH:MM:SS`` wall-clock values.  Missing trailing fields are NULL
and extra fields are dropped.  A line whose non-NULL field does not convert
is rejected, with the names of the failing columns as the reason; so is a
line that is not valid UTF-8.

Everything is regular expressions, datetime patterns and casts, so parsing
runs on the JVM with no Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE_SCHEMA = T.StructType([
    T.StructField("tripduration", T.LongType()),
    T.StructField("starttime", T.TimestampNTZType()),
    T.StructField("stoptime", T.TimestampNTZType()),
    T.StructField("start_station_id", T.LongType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_latitude", T.DoubleType()),
    T.StructField("start_station_longitude", T.DoubleType()),
    T.StructField("end_station_id", T.LongType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_latitude", T.DoubleType()),
    T.StructField("end_station_longitude", T.DoubleType()),
    T.StructField("bikeid", T.LongType()),
    T.StructField("membership_type", T.StringType()),
    T.StructField("usertype", T.StringType()),
    T.StructField("birth_year", T.LongType()),
    T.StructField("gender", T.LongType()),
])
WIDE_COLUMNS = WIDE_SCHEMA.fieldNames()

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The two landed time layouts, as Spark datetime patterns (fraction of up to six digits; longer ones are cut).
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
US_PATTERN = "M/d/yyyy HH:mm:ss"


@dataclass(frozen=True)
class Dialect:
    """How CSV files are written.

    ``line_end`` ends a line where files are read, and the first
    ``header_lines`` lines of each file are left out.  ``escape`` makes a
    delimiter outside quotes part of the text and is itself text elsewhere.
    A field that equals one of ``null_texts``, quoted or not, is NULL.  Times
    are read by the first of ``time_formats`` (Spark datetime patterns) that fits.
    """

    delimiter: str = ","
    line_end: str = "\n"
    header_lines: int = 0
    quote: str | None = '"'
    escape: str | None = "\\"
    null_texts: tuple[str, ...] = ("",)
    time_formats: tuple[str, ...] = (ISO_PATTERN, US_PATTERN)

    def __post_init__(self) -> None:
        marks = [c for c in (self.delimiter, self.quote, self.escape) if c is not None]
        if any(len(c) != 1 for c in marks) or len(set(marks)) < len(marks):
            raise ValueError(f"delimiter, quote and escape must be different single characters: {marks}")


TRIP_FILES = Dialect()


def _pattern(char: str | None) -> str:
    """A regular expression for one character; nothing for none."""
    return "" if char is None else char if char.isalnum() else "\\" + char


def split_fields(line: Column, dialect: Dialect = TRIP_FILES) -> Column:
    """The raw field texts of a line, with quoting removed and null texts as NULL."""
    cut, quote, escape = map(_pattern, (dialect.delimiter, dialect.quote, dialect.escape))
    # Quoted text up to its closing quote or the end of the line; possessive, so that long text needs no stack.
    inside = f"(?:[^{quote}]++|{quote}{quote})*+"
    quoted = [f"{quote}{inside}(?:{quote}|\\z)"] if quote else []
    escaped = [escape + cut, escape] if escape else []
    pieces = "|".join([*quoted, *escaped[:1], f"[^{quote}{escape}]++", *escaped[1:]])
    whole = "|".join([f"[^{quote}{cut}{escape}]++", *quoted, *escaped])

    def plain(piece: Column) -> Column:
        text = F.when(piece == dialect.escape + dialect.delimiter, dialect.delimiter).otherwise(piece) if escape else piece
        if not quote:
            return text
        inner = F.regexp_extract(piece, f"^{quote}({inside})", 1)
        return F.when(piece.startswith(dialect.quote), F.replace(inner, F.lit(dialect.quote * 2), F.lit(dialect.quote))).otherwise(text)

    def unquote(field: Column) -> Column:
        text = field
        if quote or escape:
            text = F.array_join(F.transform(F.regexp_extract_all(field, F.lit(pieces), 0), plain), "")
            if quote:
                text = F.when(field.rlike(f"^{quote}[^{quote}]*{quote}\\z"), F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(text)
            text = F.when(~field.rlike(f"[{quote}{escape}]"), field).otherwise(text)
        return F.when(~text.isin(*dialect.null_texts), text) if dialect.null_texts else text
    return F.transform(F.regexp_extract_all(F.concat(F.lit(dialect.delimiter), line), F.lit(f"\\G{cut}((?:{whole})*+)"), 1), unquote)


def _strip(text: Column) -> Column:
    return F.trim(text)


def _integer(text: Column) -> Column:
    """Signed decimal digits only; ANSI casts reject fractions, exponents and overflow."""
    return _strip(text).try_cast("bigint")


def _decimal(text: Column) -> Column:
    t = _strip(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def _timestamp(text: Column, formats: tuple[str, ...] = TRIP_FILES.time_formats) -> Column:
    """Wall-clock time in the first format that fits; NULL when none does or it is not a real date.

    Parsed with datetime patterns in the session zone, which is UTC, so the
    cast to TIMESTAMP_NTZ keeps the wall-clock value.
    """
    t = _strip(text)
    # Digits beyond microseconds are cut off.
    t = F.when(F.length(t) > 26, F.regexp_replace(t, r"(\.[0-9]{6})[0-9]+\z", "$1")).otherwise(t)
    return F.coalesce(*(F.try_to_timestamp(t, F.lit(pattern)) for pattern in formats)).cast("timestamp_ntz")


def _convert(text: Column, dtype: T.DataType, dialect: Dialect) -> Column:
    if isinstance(dtype, T.LongType):
        return _integer(text)
    if isinstance(dtype, T.DoubleType):
        return _decimal(text)
    if isinstance(dtype, T.TimestampNTZType):
        return _timestamp(text, dialect.time_formats)
    return text


def parse_lines(lines: DataFrame, line_col: str = "line", dialect: Dialect = TRIP_FILES) -> DataFrame:
    """Add the 16 typed columns, ``reason`` (failing columns, NULL when accepted) and ``accepted``.

    Header lines are told by ``line_number``, which only dialects with headers need.
    """
    if dialect.header_lines:
        lines = lines.where(F.col("line_number") > dialect.header_lines)
    # A generator, so that filters on typed columns read the fields and do not split the line again for each of them.
    with_fields = lines.select("*", F.explode(F.array(split_fields(F.col(line_col), dialect))).alias("_fields"))
    raw = {f.name: F.get(F.col("_fields"), i) for i, f in enumerate(WIDE_SCHEMA.fields)}
    typed = with_fields.select("*", *[_convert(raw[f.name], f.dataType, dialect).alias(f.name) for f in WIDE_SCHEMA.fields])
    failures = [F.when(raw[f.name].isNotNull() & F.col(f.name).isNull(), F.lit(f.name))
                for f in WIDE_SCHEMA.fields if not isinstance(f.dataType, T.StringType)]
    reason = F.concat_ws(",", *failures)
    return (typed.withColumn("reason", F.when(~F.is_valid_utf8(line_col), "not valid UTF-8")
                             .when(reason != "", F.concat(F.lit("does not convert: "), reason)))
                 .withColumn("accepted", F.col("reason").isNull())
                 .drop("_fields"))
