"""URL filters: a blocked Bloom filter in front of an exact join with the listed URLs.

A listed entry is a host and the start of a path; it fits the host and all its subdomains.
Each URL gives the entries that could fit it: every parent of its host with every start of
its path that has the length of a listed one. The Bloom filter drops nearly all that are
not listed; an exact join removes its false positives; the longest entry left decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators.joins import fits, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A block is one 64-bit word; each entry sets this many of its bits.
BITS_PER_ENTRY = 4
ENTRIES_PER_BLOCK = 4
# Filters of more blocks than this aren't sent to every task; the exact join then works alone.
MAX_BROADCAST_BLOCKS = 4_000_000

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks))


def _mask(entry: Column) -> Column:
    """The bits that an entry sets in its block."""
    bits = F.xxhash64(entry, F.lit("bits"))
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_PER_ENTRY):
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return mask


def bloom_filter(entries: DataFrame, entry: str, blocks: int) -> DataFrame:
    """A row for each block that is not empty: ``block`` and its 64 ``bits``."""
    return (entries.select(_block(F.col(entry), blocks).alias("block"), _mask(F.col(entry)).alias("mask"))
            .groupBy("block").agg(F.bit_or("mask").alias("bits")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", key: str = "page_id",
               unlisted: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``. Returns ``key``, ``host``, ``path``,
    ``rule`` (host and path, null if none fits) and ``verdict`` (``unlisted`` if none fits).
    A URL that is null or lacks ``://`` has an empty host and path and fits no rule. Of equal
    rules with different verdicts, ``block`` wins. Rows with a repeated key are judged each by
    its own URL, so identical rows get identical results.
    """
    entry = F.concat(F.col("host"), F.lit("\n"), F.col("path"))
    listed = materialize(rules.where("host is not null and path is not null").groupBy("host", "path")
                         .agg(F.max("verdict").alias("verdict"))
                         .select(entry.alias("entry"), F.concat("host", "path").alias("rule"), "verdict"))
    lengths = [r[0] for r in listed.select(F.length(F.substring_index("entry", "\n", -1))).distinct()
               .collect()]  # bounded by the longest path listed
    blocks = max(1, listed.count() // ENTRIES_PER_BLOCK)
    judged = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]
                              or [F.lit(None).cast("string")]), lambda x: x.isNotNull())
    urls = judged.select("host", "path").where("host != ''").distinct()
    asked = (urls.withColumn("parent", F.explode(parents)).withColumn("start", F.explode(starts))
             .select("host", "path", F.concat("parent", F.lit("\n"), "start").alias("entry")))
    if fits(listed, MAX_BROADCAST_BLOCKS * ENTRIES_PER_BLOCK):
        bloom = F.broadcast(bloom_filter(listed, "entry", blocks))
        mask = _mask(F.col("entry"))
        asked = (asked.withColumn("block", _block(F.col("entry"), blocks)).join(bloom, "block")
                 .where(F.col("bits").bitwiseAND(mask) == mask))
    best = (asked.join(listed, "entry").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), "verdict", "rule")).alias("best")))
    return (judged.join(best, ["host", "path"], "left")
            .select(F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's URL by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)
