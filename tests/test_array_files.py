"""Log files that are one JSON array over many lines, against parsing each file whole."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from ridgeline.sources import logs as L


def _expected(text: str) -> list[str]:
    """Records of a file as canonical JSON: an array's elements, or else those of its valid lines."""
    def elements(body):
        try:
            value = json.loads(body)
        except ValueError:
            return None
        return value if isinstance(value, list) else [value]
    lines = text.split("\n")
    try:
        whole = json.loads(text) if len(lines) > 1 else None
    except ValueError:
        whole = None
    found = whole if isinstance(whole, list) else [r for line in lines for r in elements(line) or []]
    return sorted(json.dumps(r, sort_keys=True) for r in found)


def _made_up_files(rng: random.Random) -> dict[str, str]:
    """Arrays in several layouts, half of them damaged on purpose by one character."""
    def value(depth=0):
        kind = rng.randrange(7 if depth < 3 else 4)
        if kind > 4:
            return {rng.choice("abc") + str(i): value(depth + 1) for i in range(rng.randrange(3))}
        return [rng.randrange(100), rng.choice(["],[", "{\"x", "a\\", "", ",", "é"]), None, True, [value(depth + 1)] if depth < 3 else 0][kind]
    files = {}
    for n in range(300):
        values = [value() for _ in range(rng.randrange(6))]
        texts = [json.dumps(v, indent=rng.choice([None, 1]), ensure_ascii=False) for v in values]
        text = "[" + rng.choice(["", "\n", " \n\n"]) + rng.choice([",\n", "\n,", "\n,\n", ", "]).join(texts) + rng.choice(["", "\n"]) + "]" + rng.choice(["", "\n", "\n \n"])
        if n % 2:
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", ",", "]", "[", "\n", '"', "}"]) + text[at + rng.randrange(2):]
        files[f"f{n}"] = text
    files |= {"lines": '[1, 2]\n[3]\n{"a": 4}\n[5]', "commas": "[1,\n,2]", "none": "[1\n2]", "last": "[1,\n2,\n]", "first": "[,\n1,\n2]", "two": "[1,\n2], [3,\n4]",
              "empty": "[\n]", "blank": "\n", "closed": "[1\n], [\n2]"}
    return files


def test_records_of_array_files_match_parsing_each_file_whole(spark, monkeypatch):
    monkeypatch.setattr(L, "SUMMED_LINES", 3)
    files = _made_up_files(random.Random(5))
    rows = [(path, i, line) for path, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    lines = spark.createDataFrame(rows, "file_path string, line_number long, line string").repartition(4)
    got = {path: [] for path in files}
    for path, text in L.records(L.file_bodies(lines)).select("file_path", F.to_json("rec")).collect():
        got[path].append(json.dumps(json.loads(text), sort_keys=True))
    for path, text in files.items():
        assert sorted(got[path]) == _expected(text), text


def test_each_element_of_a_large_array_is_a_body_of_its_own(spark):
    # Made-up records, one a line between the brackets.
    rows = [("a.json", 1, "[")] + [("a.json", i, f'{{"n": {i}}},') for i in range(2, 1000)] + [("a.json", 1000, '{"n": 1000}'), ("a.json", 1001, "]")]
    bodies = L.file_bodies(spark.createDataFrame(rows, "file_path string, line_number long, line string"))
    assert sorted((r.line_number, r.body) for r in bodies.collect()) == [(i, f'[{{"n": {i}}}]') for i in range(2, 1001)]
