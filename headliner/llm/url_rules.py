"""Allow and block rules for URLs, matched by a sorted sweep over reversed hosts.

A rule names a host and the beginning of a path. It fits the host and all its subdomains. Hosts
are reversed label by label (`a.example.org` becomes `org.example.a`), so every host above a URL
is a beginning of the URL's own reversed host. For each of them that has rules, the URL gets one
key: that host, a separator and the URL's path. A rule's path beginning is then an interval of
keys. URLs and interval bounds are sorted together, and a running value carries the innermost
open rule, which is the top of a stack of nested rules.

A host with many URLs is dealt to several sweeps, and its rules are copied to each of them, so
no sweep holds much more than `SWEEP_ROWS` URLs. Distinct URLs are judged once.

Null URLs and those without `://` have an empty host and path; no rule fits them. Of several rules
that fit, the longest wins (host and path together; then the longer host, then block before
allow). Rules with a null host or path never fit. Repeated rules and URLs change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.sources.tables import read_table

SWEEP_ROWS = 500_000
#: What happens to a URL that no rule fits.
DEFAULT_VERDICT = "allow"
PAGE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
BETWEEN = b"\x00"
AFTER_ALL = b"\xff"  # no UTF-8 text holds this byte


def url_host(url: Column) -> Column:
    """What stands between `://` and the next `/`, `?` or `#`, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _key(host: Column, path: Column) -> Column:
    return F.concat(host.cast("binary"), F.lit(BETWEEN), path.cast("binary"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each distinct (host, path) of `urls` that any rule fits.

    `rules` has host, path and verdict. Returns host, path, rule (host and path joined), verdict.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path") \
        .agg(F.max("verdict").alias("verdict")).withColumn("above", reversed_host(F.col("host")))
    labels = F.split(reversed_host(F.col("host")), r"\.")
    keys = urls.select("host", "path").distinct().withColumn("above", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))))
    named = keys.join(rules.select("above").distinct(), "above")
    sweeps = named.groupBy("above").agg(
        F.ceil(F.count(F.lit(1)) / SWEEP_ROWS).cast("int").alias("sweeps"))

    # Each rule opens and closes an interval. After a bound, the innermost open rule is the last one
    # opened at the depth that is then left.
    opened = F.struct("host", "path", "verdict")
    bounds = rules.select("above", F.explode(F.array(
        F.struct(_key(F.col("above"), F.col("path")).alias("key"), F.lit(1).alias("step"),
                 opened.alias("rule")),
        F.struct(F.concat(_key(F.col("above"), F.col("path")), F.lit(AFTER_ALL)).alias("key"),
                 F.lit(-1).alias("step"), F.lit(None).cast(
                     "struct<host:string,path:string,verdict:string>").alias("rule")))).alias("b")) \
        .select("above", "b.*")
    in_order = Window.partitionBy("above").orderBy("key", "step")
    at_depth = Window.partitionBy("above", "depth").orderBy("key", "step")
    bounds = bounds.withColumn("depth", F.sum("step").over(in_order)) \
        .withColumn("open", F.when(F.col("depth") > 0,
                                   F.last("rule", ignorenulls=True).over(at_depth)))

    both = named.join(sweeps, "above").select(
        "above", F.pmod(F.xxhash64("host", "path"), F.col("sweeps")).cast("int").alias("sweep"),
        _key(F.col("above"), F.col("path")).alias("key"), F.lit(1).alias("is_url"), "host", "path",
        F.lit(None).cast("struct<host:string,path:string,verdict:string>").alias("open")
    ).unionByName(bounds.join(sweeps, "above").select(
        "above", F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1)).alias("sweep"), "key",
        F.lit(0).alias("is_url"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"), "open"))
    sweep = Window.partitionBy("above", "sweep").orderBy("key", "is_url") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bound = F.when(F.col("is_url") == 0, F.struct(F.col("open").alias("rule")))
    fitting = both.withColumn("active", F.last(bound, ignorenulls=True).over(sweep)["rule"]) \
        .where("is_url = 1 AND active IS NOT NULL")
    best = F.max(F.struct(F.length("active.host") + F.length("active.path"), F.length("active.host"),
                          F.col("active.verdict").alias("verdict"),
                          F.concat("active.host", "active.path").alias("rule")))
    return fitting.groupBy("host", "path").agg(best.alias("best")) \
        .select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add host, path, rule and verdict; input columns of those names are replaced."""
    pages = pages.withColumn("_url", F.col(url)).drop(*({"host", "path", "rule", "verdict"} - {url}))
    pages = pages.withColumns({"host": url_host(F.col("_url")), "path": url_path(F.col("_url"))})
    return pages.drop("_url").join(match_rules(pages, rules), ["host", "path"], "left") \
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    rules = spark.createDataFrame(list(PAGE_RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules) \
        .select("page_id", "host", "path", "rule", "verdict")
