"""Credentials and other secrets in texts, with their exact places.

Three patterns find secrets by their form.  Strings of other forms count as
secrets when they look random: a window slides over the string, the counts of
the characters that enter and leave it update its Shannon entropy, and this must
reach the level set for the string's character class.  Identifiers that are random
but public are on an allow-list.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import read_table

SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
ASSIGNED = SECRET_NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
#: A string that a random secret could be; possessive, so that a long run is read once.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
KINDS = ["assign", "access", "hex", "random"]

WINDOW = 20
#: Numbers added up together where sums run over a whole text.
BLOCK = 64
#: Character classes, tried in this order, and the bits a character that a window must reach; 4.32 is the most.
CLASSES = [(r"[0-9+/_=-]+", 9.0), (r"[0-9a-fA-F-]+", 3.3), (r"(?=[a-z]*+[0-9])[a-z0-9]++", 3.5), (r"(?=[A-Z]*+[0-9])[A-Z0-9]++", 3.5),
           (r"[A-Za-z]+", 4.1), (r".+", 3.8)]
#: Random-looking strings that are no secrets: UUIDs, paths and host names of words, and placeholders.
ALLOWED = [r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"/*+(?:[A-Za-z]++[/_=-]++)++[A-Za-z]*+", r"(?i).*(example|x{6,}|placeholder|your_).*"]


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once, however often ``result`` names it."""
    return F.transform(F.array(value), result)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda total, n: total + n)


def sums_before(numbers: Column) -> Column:
    """For each of one or more ``numbers`` the sum of all before it.

    Adds up blocks first.  One pass that collects the sums would be shorter,
    but Spark copies what it has collected at every step.
    """
    def in_block(block: Column, before: Column) -> Column:
        return F.transform(block, lambda _, i: before + _sum(F.slice(block, F.lit(1), i)))

    def in_blocks(blocks: Column) -> Column:
        return _with(F.transform(blocks, _sum), lambda totals: F.flatten(F.transform(
            blocks, lambda block, i: _with(_sum(F.slice(totals, F.lit(1), i)), lambda before: in_block(block, before)))))

    return _with(numbers, lambda listed: _with(F.transform(
        F.sequence(F.lit(1), F.size(listed), F.lit(BLOCK)), lambda first: F.slice(listed, first, F.lit(BLOCK))), in_blocks))


def find_spans(text: Column, pattern: str, kind: int) -> Column:
    """Array of ``start``, ``kind``, ``end`` and the matched string, in code points, leftmost matches first."""
    hits = F.regexp_extract_all(text, F.lit(pattern), 0)
    pieces = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), hits, lambda between, hit: F.struct(
        F.length(between).cast("bigint").alias("skip"), F.length(hit).cast("bigint").alias("size"), hit.alias("found")))

    def span(piece: Column, before: Column) -> Column:
        begin = before + piece["skip"]
        return F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + piece["size"]).alias("end"), piece["found"].alias("found"))

    spans = _with(pieces, lambda listed: F.zip_with(listed, sums_before(F.transform(listed, lambda p: p["skip"] + p["size"])), span))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:bigint,kind:int,end:bigint,found:string>>"))


def window_entropy(string: Column, enough: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``window`` neighbouring characters.

    One character enters and one leaves at a time; only the counts of these
    two, and the sum over counts of n * log2(n), change.  The search ends at
    the first window that reaches ``enough``.
    """
    weights = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    #: What one more of a character adds to the sum when there are n already.
    gains = F.array(*(F.lit(more - less) for less, more in pairwise(weights)))

    def count_of(letter: Column, letters: Column) -> Column:
        return F.length(letters) - F.length(F.replace(letters, letter, F.lit("")))

    def enter(state: Column, letter: Column) -> Column:
        total = state["total"] + F.get(gains, count_of(letter, state["held"]))
        return F.struct(F.concat(state["held"], letter).alias("held"), total.alias("total"), state["most"].alias("most"), state["enough"].alias("enough"))

    def leave(state: Column) -> Column:
        first = F.substring(state["held"], 1, 1)
        return F.struct(F.substring(state["held"], 2, window).alias("held"),
                        (state["total"] - F.get(gains, count_of(first, state["held"]) - 1)).alias("total"),
                        F.greatest(state["most"], F.lit(math.log2(window)) - state["total"] / window).alias("most"), state["enough"].alias("enough"))

    def step(state: Column, letter: Column) -> Column:
        return _with(enter(state, letter), lambda now: F.when(F.length(now["held"]) == window, leave(now)).otherwise(now))

    # The level is part of the state because a lambda would work out an outer expression anew for every letter.
    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"), enough.alias("enough"))
    return F.aggregate(F.regexp_extract_all(string, F.lit("(?s)."), 0), start,
                       lambda state, letter: F.when(state["most"] >= state["enough"], state).otherwise(step(state, letter)), lambda state: state["most"])


def _looks_random(string: Column) -> Column:
    level = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        level = F.when(string.rlike(f"^{pattern}$"), bits).otherwise(level)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(f"^{pattern}$")
    # Plain words are most of the long strings; without a digit or an inner capital nothing needs counting.
    return string.rlike("[0-9]|[a-z][A-Z]") & (level < 5) & ~allowed & (window_entropy(string, level) >= level)


def known_spans(text: Column) -> Column:
    """Secrets found by pattern: an array of ``start``, ``kind`` (its place in ``KINDS``), ``end`` and ``found``.

    Null and empty texts have none.  Matches of one kind do not overlap;
    matches of different kinds may.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(find_spans(text, ASSIGNED, 0), lambda s: F.length(F.regexp_extract(s["found"], ASSIGNED, 1)) >= ASSIGNED_LENGTH)
    return F.concat(assigned, find_spans(text, ACCESS_KEY, 1), find_spans(text, LONG_HEX, 2))


def random_spans(text: Column) -> Column:
    """Random-looking strings of ``text`` that hold no secret of a known form and are part of none."""
    text = F.coalesce(text, F.lit(""))
    known = "|".join([ASSIGNED, ACCESS_KEY, LONG_HEX, f"{SECRET_NAME}$"])
    # Assigned secrets are matched too, so that the search goes on behind them.
    return F.filter(find_spans(text, f"{ASSIGNED}|{CANDIDATE}", 3), lambda s: ~s["found"].rlike(known) & _looks_random(s["found"]))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its secrets: ``known`` by pattern and ``random`` by entropy, each in order of place."""
    return docs.select("doc_id", F.sort_array(known_spans(F.col("text"))).alias("known"), random_spans(F.col("text")).alias("random"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    def number(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("known", "random"))).alias("spans"))
