"""Allow and block rules for URLs, found through their rarest word.

Most URLs fit no rule, so no URL is matched against all of them.  Every rule
names words that any URL it fits must contain; the rule is filed under the one
that the URLs at hand contain least often.  The words of a URL fetch the rules
filed under them, and only those rules run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import DIMENSION_BROADCAST_ROWS, read_table

ALLOW, BLOCK = "allow", "block"
WORD_BREAK = "[^A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` searches the lower-case host followed by the path; ``words`` occur whole in all it finds.

    Of the rules that fit a URL, the one of the highest ``rank`` decides.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> Rule:
    """Fits a host and its subdomains where the path starts as given, like ``example.org/en/``; the longest wins."""
    host, slash, path = site.partition("/")
    host = host.lower()
    whole = re.split(WORD_BREAK, host) + re.split(WORD_BREAK, path)[:-1]
    quoted = "".join(c if c.isalnum() or c in "/_" else "\\" + c for c in host + slash + path)
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{quoted}", tuple(w for w in whole if w), 1000 + len(site))


def site_rules(sites: DataFrame) -> DataFrame:
    """The rules of a table of any length with columns ``site`` and ``verdict``, each made as ``site_rule`` makes it.

    Rows without a site or verdict make no rule.
    """
    host, path = F.lower(F.regexp_extract("site", "^[^/]*", 0)), F.regexp_extract("site", "(?s)^[^/]*(.*)", 1)
    # The last word of a path may go on in a URL that the rule fits.
    words = F.concat(F.split(host, WORD_BREAK), F.slice(F.split(path, WORD_BREAK), 1, F.size(F.split(path, WORD_BREAK)) - 1))
    quoted = F.regexp_replace(F.concat(host, path), r"([^\p{L}\p{N}/_])", r"\\$1")
    return sites.where(F.col("site").isNotNull() & F.col("verdict").isNotNull()).select(
        F.col("site").alias("name"), "verdict", F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted).alias("pattern"),
        F.array_distinct(F.filter(words, lambda w: w != "")).alias("words"), (F.length("site") + 1000).alias("rank"))


def host_word_rule(word: str, verdict: str = BLOCK) -> Rule:
    """Fits every host with ``word`` between dots or hyphens; any rule for a site goes before it."""
    return Rule(word, verdict, rf"^(?:[^/]*[.-])?{word}(?:[.-]|/|$)", (word,), 0)


#: Words in host names that stand for advertising, gambling and adult content.
UNWANTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra")
SITES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


RULE_COLUMNS = "name string, verdict string, pattern string, words array<string>, rank int"


def judge(urls: DataFrame, rules: list[Rule] | DataFrame, default: str = ALLOW) -> DataFrame:
    """Every distinct value of ``url`` with ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    ``rules`` is a list or a table with the fields of ``Rule`` as columns.  A
    table is sent to every task up to ``DIMENSION_BROADCAST_ROWS`` rules and
    shuffled beyond them.  Of rules of one name, the one of the highest rank counts,
    then ``block``.  A null ``url`` is a value like any other.  Where no rule
    fits, ``rule`` is null and ``verdict`` is ``default``.  A rule without
    words could never be found and is an error.
    """
    if isinstance(rules, list):
        wordless = [rule.name for rule in rules if not rule.words]
        stated = urls.sparkSession.createDataFrame([(r.name, r.verdict, r.pattern, list(r.words), r.rank) for r in rules], RULE_COLUMNS)
    else:
        wordless = [row.name for row in rules.where(F.size("words") < 1).select("name").limit(10).collect()]
        stated = rules
    if wordless:
        raise ValueError(f"rules without words: {wordless}")

    few = isinstance(rules, list) or rules.count() <= DIMENSION_BROADCAST_ROWS

    def sent(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df
    parts = urls.select("url").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    stated = stated.groupBy("name").agg(F.max(F.struct("rank", "verdict", "pattern", "words")).alias("rule")).select("name", "rule.*")
    worded = parts.select("*", F.explode(F.array_distinct(F.split(F.concat("host", F.lit("/"), "path"), WORD_BREAK))).alias("word"))

    named = stated.select("name", F.explode("words").alias("word"))
    counts = worded.join(sent(named.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("urls"))
    filed = named.join(counts, "word", "left").groupBy("name").agg(F.min_by("word", F.struct(F.coalesce("urls", F.lit(0)), "word")).alias("word"))
    index = filed.join(stated.drop("words"), "name").withColumnRenamed("name", "rule")

    fits = worded.join(sent(index), "word").where(F.expr("concat(host, path) rlike pattern"))
    decided = fits.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.struct("rank", "rule")).alias("best"))
    return parts.join(decided, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, by site and otherwise by unwanted words in its host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    rules = [site_rule(*s) for s in SITES] + [host_word_rule(w) for w in UNWANTED_HOST_WORDS]
    judged = judge(pages, rules).withColumn("by_site", F.col("rule").isin([site for site, _ in SITES]))
    return pages.join(judged, "url").select(
        "page_id", "host", "path", F.when(F.col("by_site"), F.col("rule")).alias("rule"), "verdict",
        F.when(~F.col("by_site"), F.col("rule")).alias("host_word"))
