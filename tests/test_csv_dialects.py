"""CSV dialects: splitting against files written by the csv module, and loading files of another dialect."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import loads
from ridgeline.sources.trip_csv import Dialect, parse_lines, split_fields
from ridgeline.streaming.trips import hourly_totals

DIALECTS = [Dialect(delimiter=";", quote="'", escape=None), Dialect(delimiter="\t", escape=None),
            Dialect(delimiter="^", quote="]", escape="-"), Dialect(delimiter="|", quote=None),
            Dialect(delimiter=";", quote=None, escape=None, null_texts=("-", "n/a"))]


def _written(fields: list[str], dialect: Dialect) -> str:
    if dialect.quote is None:
        return dialect.delimiter.join(f.replace(dialect.delimiter, f"{dialect.escape}{dialect.delimiter}") for f in fields)
    out = io.StringIO()
    csv.writer(out, delimiter=dialect.delimiter, quotechar=dialect.quote, quoting=csv.QUOTE_ALL, lineterminator="").writerow(fields)
    return out.getvalue()


@pytest.mark.parametrize("dialect", DIALECTS)
def test_lines_split_into_the_fields_they_were_written_from(spark, dialect):
    """Fields made up of the characters that some dialect treats specially."""
    rng, rows = random.Random(3), []
    for _ in range(200):
        fields = ["".join(rng.choice("ab;'|^ ,-]\"\t") for _ in range(rng.randrange(5))) for _ in range(4)] + ["n/a", "-"]
        if dialect.quote is None and dialect.escape is None:
            fields = [f.replace(dialect.delimiter, "") for f in fields]
        rows.append((_written(fields, dialect), [None if f in dialect.null_texts else f for f in fields]))
    found = spark.createDataFrame(rows, "line string, fields array<string>").select("line", "fields", split_fields(F.col("line"), dialect).alias("found"))
    assert [tuple(r) for r in found.collect() if r.fields != r.found] == []


@pytest.mark.parametrize("marks", [{"delimiter": '"'}, {"delimiter": "||"}, {"quote": "\\"}, {"quote": ""}])
def test_marks_must_be_different_single_characters(marks):
    with pytest.raises(ValueError):
        Dialect(**marks)


def test_filters_on_parsed_lines_split_each_line_once(spark):
    lines = spark.createDataFrame([("60,2020-01-01 00:00:00",)], "line string")
    plan = parse_lines(lines).where("accepted").select("starttime", "tripduration")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("\\G") == 1


def test_hourly_totals_of_trip_files_split_each_line_once(spark):
    lines = spark.createDataFrame([("60,2020-01-01 00:00:00",)], "line string")
    assert hourly_totals(lines)._jdf.queryExecution().optimizedPlan().toString().count("\\G") == 1
