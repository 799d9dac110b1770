"""Server log records from landed JSON-lines files.

A body is one JSON value; an array body holds several records.  Parsing is
strict: invalid text, a key repeated within an object or a number with a
leading zero makes the body an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions import documents as J
from ridgeline.functions.temporal import time_of_day
from ridgeline.sources.tables import settled


def file_bodies(lines: DataFrame) -> DataFrame:
    """Bodies (file_path, line_number, ``body``) of landed files, given their lines.

    Every line is a body, except where the lines of a file together are one
    JSON array.  Its elements are then put into bodies of their own, arrays of
    the elements that share lines, so that a file of any size is never one
    row.  An empty array over several lines gives no body.
    """
    bordered = settled(_bordered_files(lines), "array-files")
    if bordered.isEmpty():
        return lines.select("file_path", "line_number", F.col("line").alias("body"))
    pieces, arrays = _array_pieces(lines, bordered)
    plain = lines.join(arrays, "file_path", "left_anti").select("file_path", "line_number", F.col("line").alias("body"))
    return plain.unionByName(pieces.join(arrays, "file_path", "left_semi").select("file_path", "line_number", "body"))


#: Lines of a file that one task sums up, so that a large file is no single group.
SUMMED_LINES = 100_000
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SPACE = r"[ \t\r\n]*+"


def _bordered_files(lines: DataFrame) -> DataFrame:
    """Files of several lines that open with ``[`` and close with ``]``, with their ``first`` and ``last`` line that is not blank."""
    number, line = F.col("line_number"), F.col("line")
    ends = lines.where(line.rlike(r"[^ \t\r]")).groupBy("file_path").agg(
        F.min(number).alias("first"), F.max(number).alias("last"),
        F.min_by(line.rlike(rf"^{_SPACE}\["), number).alias("opens"), F.max_by(line.rlike(rf"\]{_SPACE}\z"), number).alias("closes"))
    return ends.where(F.col("opens") & F.col("closes") & (F.col("first") < F.col("last"))).select("file_path", "first", "last")


def _with_running_sum(lines: DataFrame, value: str, name: str) -> DataFrame:
    """``lines`` with the sum of ``value`` over the lines of the same file up to each one.

    Blocks of lines are summed apart; only their totals are put in order per file.
    """
    blocks = lines.withColumn("block", F.floor(F.col("line_number") / SUMMED_LINES))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("file_path", "block").agg(F.sum(value).alias("total")).select(
        "file_path", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("file_path", "block").orderBy("line_number").rowsBetween(Window.unboundedPreceding, 0)
    return blocks.join(totals, ["file_path", "block"]).withColumn(name, F.col("before") + F.sum(value).over(so_far)).drop("block", "before")


def _array_pieces(lines: DataFrame, bordered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Elements of files that are one array, as (file_path, line_number, ``body``), and the list of those files.

    A line feed cannot be part of a JSON string, so brackets outside strings
    give the depth after every line.  Where it is 1, an element has ended: the
    file is cut there.  It is an array if every piece is a list of valid
    values and exactly one comma stands between neighbours.  Pieces of other
    files come along and are to be left out.
    """
    line, text = F.col("line"), F.col("text")
    structure = F.regexp_replace(line, _STRING, "")
    nested = lines.join(bordered, "file_path").where(line.rlike(r"[^ \t\r]")).select(
        "file_path", "line_number", "line", "first", "last",
        (F.regexp_count(structure, F.lit(r"[\[{]")) - F.regexp_count(structure, F.lit(r"[\]}]"))).alias("change"))
    depths = settled(_with_running_sum(nested, "change", "depth"), "array-depths")
    at_end = F.col("line_number") == F.col("last")
    closed = depths.groupBy("file_path").agg(F.bool_and(F.when(at_end, F.col("depth") == 0).otherwise(F.col("depth") > 0)).alias("closed"))
    inner = F.when(F.col("line_number") == F.col("first"), F.regexp_replace(line, rf"^{_SPACE}\[", "")).otherwise(line)
    inside = (depths.join(closed.where("closed"), "file_path")
              .select("file_path", "line_number", "depth", F.when(at_end, F.regexp_replace(inner, rf"\]{_SPACE}\z", "")).otherwise(inner).alias("text"))
              .where(text.rlike(r"[^ \t\r]"))
              .withColumn("ends", ((F.col("depth") == 1) & ~text.rlike(rf"^{_SPACE},{_SPACE}\z")).cast("int")))
    listed = (_with_running_sum(inside, "ends", "ended").withColumn("piece", F.col("ended") - F.col("ends"))
              .groupBy("file_path", "piece").agg(F.min("line_number").alias("line_number"),
                                                 F.sort_array(F.collect_list(F.struct("line_number", "text"))).alias("lines"))
              .withColumn("text", F.array_join("lines.text", "\n")))
    values = F.regexp_replace(F.regexp_replace(text, rf"^{_SPACE},", ""), rf",{_SPACE}\z", "")
    pieces = listed.select("file_path", "piece", "line_number", F.concat(F.lit("["), values, F.lit("]")).alias("body"),
                           text.rlike(rf"^{_SPACE},").cast("int").alias("comma_before"), text.rlike(rf",{_SPACE}\z").cast("int").alias("comma_after"))
    pieces = settled(pieces, "array-pieces")

    invalid = pieces.where((F.size(J.valid_values("body")) == 0) | F.col("body").rlike(rf"^\[{_SPACE}\]\z")).select("file_path")
    sides = F.array(F.struct((F.col("piece") - 1).alias("gap"), F.col("comma_before").alias("comma")),
                    F.struct(F.col("piece").alias("gap"), F.col("comma_after").alias("comma")))
    # Between two pieces a gap has two sides and one comma; before the first and after the last, one side and none.
    unseparated = pieces.select("file_path", F.inline(sides)).groupBy("file_path", "gap").agg(
        F.sum("comma").alias("commas"), F.count("*").alias("sides")).where("commas != sides - 1").select("file_path")
    arrays = closed.where("closed").select("file_path").join(invalid.unionByName(unseparated), "file_path", "left_anti")
    return pieces, settled(arrays, "whole-arrays")


def _elements(parsed: Column) -> Column:
    array = J.array_at(parsed, "$")
    return F.when(array.isNotNull(), array).otherwise(F.array(parsed))


def records(lines: DataFrame) -> DataFrame:
    """One row per record of every valid body: file_path, line_number, pos and ``rec``.

    Invalid bodies are ignored; an empty array body gives no record.
    """
    parsed = J.with_valid(lines, "body", "parsed")
    return parsed.select("file_path", "line_number", F.posexplode(_elements(F.col("parsed"))).alias("pos", "rec"))


def parsed_records(lines: DataFrame) -> DataFrame:
    """Every body parsed once: file_path, ``error`` and ``rec``, one row per record or invalid body.

    Each task keeps the rows of a file together, in the order of its lines.
    """
    ordered = lines.select("file_path", "line_number", "body").sortWithinPartitions("file_path", "line_number")
    parsed = ordered.select("file_path", F.explode_outer(J.valid_values("body")).alias("parsed"))
    return parsed.select("file_path", F.col("parsed").isNull().alias("error"), F.explode(_elements(F.col("parsed"))).alias("rec"))


def record_count(parsed: Column) -> Column:
    """Number of records a parsed body holds (0 for an invalid body)."""
    array = J.array_at(parsed, "$")
    return (F.when(parsed.isNull(), 0).when(array.isNotNull(), F.size(array)).otherwise(1)).cast("bigint")


def file_validation(lines: DataFrame) -> DataFrame:
    """Per file: records in valid bodies, bodies failing strict parsing, and whether it lands."""
    parsed = lines.select("file_path", F.explode_outer(J.valid_values("body")).alias("parsed"))
    per_file = parsed.groupBy("file_path").agg(
        F.sum(record_count(F.col("parsed"))).cast("bigint").alias("records"),
        F.sum(F.when(F.col("parsed").isNull(), 1).otherwise(0)).cast("bigint").alias("errors"))
    return per_file.withColumn("status", F.when(F.col("errors") == 0, "loaded").otherwise("skipped"))


def header_columns(rec: Column, pid_type: str = "bigint") -> list[Column]:
    """Record-level columns: ts (wall clock), date, time of day, pid, tid, sev, req, sess, site."""
    ts = J.get(rec, "$.ts", "timestamp_ntz")
    return [ts.alias("ts"), F.to_date(ts).alias("date"), time_of_day(ts).alias("time"),
            J.get(rec, "$.pid", pid_type).alias("pid"), J.get(rec, "$.tid").alias("tid"),
            J.get(rec, "$.sev").alias("sev"), J.get(rec, "$.req").alias("req"),
            J.get(rec, "$.sess").alias("sess"), J.get(rec, "$.site").alias("site")]


def owner_columns(job: Column) -> list[Column]:
    """Dashboard, worksheet and component that issued a job."""
    return [J.get(job, "$['owner-dashboard']").alias("view"),
            J.get(job, "$['owner-worksheet']").alias("sheet"),
            J.get(job, "$['owner-component']").alias("qptype")]
