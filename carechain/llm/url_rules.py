"""Judging URLs by host and path rules with a sort-merge range join.

Hosts are written back to front (``a.example.net`` becomes ``net.example.a.``), so a rule for a host
and its subdomains is one interval of keys, and the intervals of rules are nested or apart.  Rule
boundaries and pages are sorted together; a sweep then reads, for every page, the rules active at
its key from the last boundary before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carechain.session import cut_lineage

RULE = "struct<host:string,path:string,verdict:string>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as rows, from (verdict, host, path) tuples."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty when it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """(key, active): the rules that hold from each boundary on, until the next one.

    ``active`` has the rules of one host and of the hosts above it.
    """
    hosts = rules.select("host").distinct().withColumn("labels", _labels(F.col("host")))
    above = hosts.select(F.col("host").alias("of"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("labels")),
        lambda n: F.concat_ws(".", F.reverse(F.slice("labels", 1, n))))).alias("host"))
    stacks = above.join(rules, "host").groupBy("of").agg(F.collect_list(F.struct("host", "path", "verdict")).alias("stack"))
    key = F.concat_ws(".", _labels(F.col("of")))
    # "/" follows "." in code-point order, so it closes the interval of everything that starts with "key."
    return stacks.select(F.inline(F.array(
        F.struct(F.concat(key, F.lit(".")).alias("key"), F.col("stack").alias("active")),
        F.struct(F.concat(key, F.lit("/")).alias("key"),
                 F.filter("stack", lambda r: r["host"] != F.col("of")).alias("active")))))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    A rule fits its host and all subdomains when the path starts with the rule's path.  The longest
    fitting rule wins, by length of host and path together, then by host.  Without one the verdict is
    ``default`` and the rule is null.  Repeated rows are judged one by one; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    keyed = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", F.concat(F.concat_ws(".", _labels(F.col("host"))), F.lit(".")).alias("key"),
        F.lit(None).cast(f"array<{RULE}>").alias("active"), F.xxhash64("page_id", "path").alias("spread"))
    marks = _boundaries(rules).select(
        F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"), "key", "active", F.lit(-(2 ** 63)).alias("spread"))
    # The spread splits a host with many pages over several ranges.  The ranges are stored, since
    # both the sweep and the carried state below must see the same ones.
    ranged = cut_lineage(keyed.unionByName(marks).repartitionByRange("key", "spread")
                         .withColumn("range_no", F.spark_partition_id()))

    # What is active at the end of a range holds until the next boundary in a later range.
    closing = ranged.filter(F.col("active").isNotNull()).groupBy("range_no").agg(F.max_by("active", "key").alias("closing"))
    ranges = ranged.select("range_no").distinct().join(closing, "range_no", "left")
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("range_no", F.last("closing", ignorenulls=True).over(earlier).alias("carried"))

    so_far = Window.partitionBy("range_no").orderBy("key", "spread").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = ranged.withColumn("active", F.last("active", ignorenulls=True).over(so_far)).filter(F.col("host").isNotNull())
    fitting = F.filter(F.coalesce("active", "carried"), lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        (F.length(r["host"]) + F.length(r["path"])).alias("size"), F.length(r["host"]).alias("host_size"),
        F.concat(r["host"], r["path"]).alias("rule"), r["verdict"].alias("verdict"))))
    return swept.join(carried, "range_no").withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
