"""Log jobs against a plain-Python model of the same rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import logs
from ridgeline.sources import logs as L
from tests import logs_model as model
from tests.conftest import normalise


@pytest.fixture(scope="module")
def raw_lines(spark, sf01):
    return [tuple(r) for r in spark.read.parquet(f"{sf01}/log_lines.parquet").collect()]


def test_file_validation_matches_model(spark, sf01, raw_lines):
    expected = {}
    for path, (errors, recs) in model.records_by_file(raw_lines).items():
        expected[path] = (len(recs), errors, "loaded" if errors == 0 else "skipped")
    got = {r.file_path: (r.records, r.errors, r.status) for r in logs.log_file_validation(spark, sf01).collect()}
    assert got == expected
    assert any(v[2] == "skipped" for v in got.values())


def test_landing_keeps_whole_valid_files_with_distinct_ids(spark, sf01, raw_lines):
    landed = logs.log_landing(spark, sf01)
    rows = landed.select("id_json", F.to_json("log_json").alias("j")).collect()
    ids = [r.id_json for r in rows]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    def canonical(text):
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    expected = sorted(canonical(json.dumps(r)) for r in model.landed_records(raw_lines))
    assert sorted(canonical(r.j) for r in rows) == expected


def test_one_file_is_numbered_by_many_tasks_and_skipped_files_take_no_ids(spark):
    # Made-up records: a large file dealt to several tasks, one with an error, one without a path.
    rows = [("large.json", i, f'{{"n": {i}}}') for i in range(1, 101)]
    rows += [("bad.json", i, f'{{"n": {i}}}') for i in range(1, 41)] + [("bad.json", 41, '{"n": ')]
    rows += [(None, 1, '[{"n": 1}, null]'), ("empty.json", 1, "[]")]
    lines = spark.createDataFrame(rows, "file_path string, line_number long, body string").repartition(4, "line_number")
    landed, skipped = logs.land(lines, 11)
    once, again = ([tuple(r) for r in landed.select("id_json", F.to_json("log_json")).orderBy("id_json").collect()] for _ in range(2))
    assert once == again and [i for i, _ in once] == list(range(11, 113))
    assert sorted(text for _, text in once) == sorted([f'{{"n":{i}}}' for i in range(1, 101)] + ['{"n":1}', "null"])
    assert [tuple(r) for r in skipped.collect()] == [("bad.json", 1)]


def test_landing_nothing_gives_no_rows(spark):
    landed, skipped = logs.land(spark.createDataFrame([], "file_path string, line_number long, body string"))
    assert (landed.count(), skipped.count()) == (0, 0)


def test_query_facts_match_model(spark, sf01, raw_lines):
    facts = logs.log_query_facts(spark, sf01)
    cols = ["ts", "pid", "user", "sess", "query_id", "query_subid", "elapsed_query", "view", "sheet",
            "qptype", "cache_hit", "protocol_id", "query_text"]
    got = facts.select(*cols).collect()
    expected = model.fact_rows(model.landed_records(raw_lines))
    assert normalise(got) == normalise(expected)
    uids = [r[0] for r in facts.select("query_uid").collect()]
    assert sorted(uids) == list(range(1, len(uids) + 1))


def test_sessions_match_model(spark, sf01, raw_lines):
    expected = model.session_rows(model.fact_rows(model.landed_records(raw_lines)))
    got = logs.session_summary(spark, sf01).collect()
    assert normalise(got) == normalise(expected)
    counts = [r.queries for r in got]
    assert counts == sorted(counts, reverse=True)


def test_batches_and_queries_read_all_files(spark, sf01, raw_lines):
    recs = [r for _, (_, rs) in model.records_by_file(raw_lines).items() for r in rs]
    batches = [r for r in recs if isinstance(r, dict) and r.get("k") == "qp-batch-summary"]
    assert logs.log_batches(spark, sf01).count() == len(batches)
    n_queries = sum(len(j.get("queries") or []) for b in batches for j in (b.get("v", {}).get("jobs") or [])
                    if isinstance(j, dict))
    assert logs.log_queries(spark, sf01).count() == n_queries
    assert logs.log_external_table(spark, sf01).count() == len(recs)


def test_numbering_with_repeated_job_ids(spark):
    # Made-up batch summary: job ids 7, 8, 7; the second job 7 continues the first's numbering.
    rec = {"k": "qp-batch-summary", "ts": "2024-01-01T00:00:00.000", "user": "u", "sess": "s",
           "v": {"jobs": [{"query-id": 7, "elapsed": 1.0, "queries": [{"query-compiled": "a"}, {"query-compiled": "b"}]},
                          {"query-id": 8, "elapsed": 2.0, "queries": []},
                          {"query-id": 7, "elapsed": 3.0, "queries": [{"query-compiled": "c},{d"}]}]}}
    staged = spark.createDataFrame([(1, json.dumps(rec))], "id_json long, body string").select(
        "id_json", F.parse_json("body").alias("log_json"))
    got = [(r.query_id, r.query_subid, r.elapsed_query, r.query_text)
           for r in logs.query_facts(staged).orderBy("query_subid").collect()]
    assert got == [(7, 1, 0.0, "a"), (7, 2, 1.0, "b"), (7, 3, 3.0, "c},{d")]


def test_strict_parsing_rules(spark):
    # Made-up bodies: valid, repeated key, leading zero, truncated, array, empty array.
    bodies = ['{"a": 1}', '{"a": 1, "a": 2}', '{"a": 017}', '{"a": ', '[{"a": 1}, {"a": 2}]', '[]']
    lines = spark.createDataFrame([("f.json", i + 1, b) for i, b in enumerate(bodies)],
                                  "file_path string, line_number long, body string")
    report = L.file_validation(lines).first()
    assert (report.records, report.errors, report.status) == (3, 3, "skipped")
    assert L.records(lines).count() == 3


def test_external_table_sees_new_files_only_after_refresh(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    files = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    folder = str(tmp_path / "landing")
    lines.where(F.col("file_path") == files[0]).write.parquet(folder)
    table = logs.ExternalLogTable(spark, lambda: spark.read.parquet(folder), str(tmp_path / "ext"))
    before = table.read().count()
    lines.where(F.col("file_path") == files[1]).write.mode("append").parquet(folder)
    assert table.read().count() == before
    table.refresh()
    expected = L.records(lines.where(F.col("file_path").isin(files[0], files[1]))).count()
    assert table.read().count() == expected > before


def test_export_writes_at_most_n_gzip_files_holding_every_record(spark, sf01):
    exported = logs.log_export_gzip(spark, sf01, files=3)
    files = exported.inputFiles()
    assert 0 < len(files) <= 3 and all(f.endswith(".txt.gz") or f.endswith(".gz") for f in files)
    import gzip
    with gzip.open(files[0].replace("file:", ""), "rt") as f:
        first = f.readline()
    assert first.startswith("{") or first.startswith("[") or first == ""
    landed = logs.log_landing(spark, sf01)
    assert exported.count() == landed.count()
