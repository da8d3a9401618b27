"""Benchmark decontamination by templates, which also finds re-parameterised questions.

Numbers, names and units of measure become typed placeholders in documents and benchmark
items alike. Windows of the resulting templates are hashed and joined. An item counts as
leaked where enough of its windows stand in a document at one distance, and where its slots
in those windows are filled consistently: what the item says in two places, the document
does too. Names can only be told by their capitals, so there are two templates: one in which
they are plain lower-case words, which finds copies in any case, and one with a placeholder for
each run of capitalised words, which finds questions about someone else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators.joins import join_small, materialize

WINDOW_WORDS = 8
# Windows of an item that must follow each other; an item with fewer must occur as a whole.
MIN_WINDOWS = 6
# Shorter items occur by chance inside texts; only a text that is nothing else holds one.
MIN_ITEM_WORDS = 5

UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "mile", "miles", "mg", "g", "kg",
         "gram", "grams", "pound", "pounds", "ounces", "tons", "ml", "l", "liter", "liters", "litres",
         "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
         "month", "months", "year", "years", "percent", "dollar", "dollars", "euro", "euros", "cents",
         "meter", "meters", "metres", "degrees"]
NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"
CAPITALISED = r"(?<!\p{L})\p{Lu}\p{Ll}++(?!\p{L})"
NAMES = rf"{CAPITALISED}(?: {CAPITALISED})*+"


def _joined_decimals(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "_")


def template_words(text: Column, names: bool = False) -> Column:
    """Lower-case words, with placeholders for numbers and the units after numbers.

    With ``names``, each run of capitalised words is one placeholder too.
    """
    joined = _joined_decimals(text)
    numbered = F.regexp_replace(F.lower(F.regexp_replace(joined, NAMES, NAME) if names else joined),
                                r"\d[\d_]*", f" {NUMBER} ")
    measured = F.regexp_replace(numbered, f"(?<={NUMBER} {{1,2}})(?:{'|'.join(UNITS)})(?![\\p{{L}}])", UNIT)
    return F.filter(F.split(measured, rf"[^\p{{L}}{NUMBER}-{UNIT}]+"), lambda w: w != "")


def plain_words(text: Column, names: bool = False) -> Column:
    """The same words as :func:`template_words`, each as it stands in the text; of a name, its first word."""
    joined = _joined_decimals(text)
    if names:
        joined = F.regexp_replace(joined, rf"({CAPITALISED})(?: {CAPITALISED})++", "$1")
    spaced = F.regexp_replace(F.lower(joined), r"\d[\d_]*", " $0 ")
    return F.filter(F.split(spaced, r"[^\p{L}\d_]+"), lambda w: w.rlike(r"[^_]"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value found once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _joined_windows(hashes: Column, by: int) -> Column:
    """Hashes of windows that are ``by`` words longer, each from two given ones that far apart."""
    n = F.greatest(F.size(hashes) - by, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, by + 1, n), lambda a, b: F.xxhash64(a, b))


def _windows(texts: DataFrame, text: str, sizes: list[int]) -> DataFrame:
    """Hashes of all windows of each text's templates in place of the text: ``names``, ``size``, ``at`` and ``hash``.

    ``at`` counts from 0. Windows under eight words are hashed without placeholders for names, as
    little else would be left of them. A text under five words is one window of its plain words.
    """
    def row(names: bool, size: Column, hashes: Column) -> Column:
        return F.struct(F.lit(names).alias("names"), size.alias("size"), hashes.alias("hashes"))

    def windows(words: Column, names: bool, sizes: list[int]) -> Column:
        pairs = _bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _joined_windows(h, 1))
        return _bound(_bound(pairs, lambda h: _joined_windows(h, 2)),
                      lambda h: F.array(*[row(names, F.lit(n), _joined_windows(h, n - 4)) for n in sizes]))

    whole = F.array(row(False, F.size(plain_words(F.col(text))), F.array(F.xxhash64(plain_words(F.col(text))))))
    plain = _bound(template_words(F.col(text)), lambda words: F.when(
        F.size(words) < MIN_ITEM_WORDS, whole).otherwise(windows(words, False, sizes)))
    named = windows(template_words(F.col(text), True), True, [WINDOW_WORDS])
    others = [c for c in texts.columns if c != text]
    return (texts.select(*others, F.inline(F.concat(plain, named)))
            .select(*others, "names", "size", F.posexplode("hashes").alias("at", "hash")))


def contamination(texts: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
                  item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """Which texts hold which benchmark items: ``key``, ``item_id`` and ``windows`` found.

    One row per pair. Texts and items that are null or without words give no rows, and an item under
    five words is found only in a text of just these words. Rows with a repeated key count as one text.
    """
    asked = materialize(items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("item_text"))
                        .withColumn("words", template_words(F.col("item_text")))
                        .where(F.size("words") > 0))
    short = asked.select(F.size("words")).where(F.size("words").between(MIN_ITEM_WORDS, WINDOW_WORDS - 1)).distinct().collect()
    sizes = [WINDOW_WORDS, *sorted(r[0] for r in short)]  # at most three more
    windows = (_windows(asked.select("item_id", F.size("words").alias("n"), "item_text"), "item_text", sizes)
               .where(F.col("size") == F.least("n", F.lit(WINDOW_WORDS)))
               .groupBy("item_id", "names", "hash").agg(F.min("at").alias("item_at"), F.first("size").alias("item_size")))
    needed = windows.groupBy("item_id", "names").agg(F.least(F.count(F.lit(1)), F.lit(MIN_WINDOWS)).alias("needed"))
    windows = windows.join(needed, ["item_id", "names"])

    found = join_small(_windows(texts.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", sizes),
                       windows, ["names", "hash"])
    runs = materialize(found.groupBy("key", "item_id", "names", (F.col("at") - F.col("item_at")).alias("shift"))
                       .agg(F.collect_set("item_at").alias("places"), F.max("needed").alias("needed"),
                            F.max("item_size").alias("item_size"))
                       .withColumn("windows", F.size("places").cast("long")).where("windows >= needed").drop("needed"))

    templates = [asked.select("item_id", F.lit(k).alias("names"), F.posexplode(F.arrays_zip(
        template_words(F.col("item_text"), k).alias("word"), plain_words(F.col("item_text"), k).alias("value"))).alias("at", "slot"))
        for k in (False, True)]
    slots = (templates[0].unionAll(templates[1])
        .where(F.col("slot.word").isin(NUMBER, NAME, UNIT)).select("item_id", "names", "at", "slot.value"))
    filled = materialize(runs.join(slots, ["item_id", "names"]).where(F.exists(
        "places", lambda first: F.col("at").between(first, first + F.col("item_size") - 1))).drop("places"))
    plain = join_small(texts.select(F.col(key).alias("key"), F.col(text).alias("text")),
                       filled.select("key").distinct(), "key", "left_semi")
    both = F.array(F.struct(F.lit(False).alias("names"), plain_words(F.col("text")).alias("plain")),
                   F.struct(F.lit(True).alias("names"), plain_words(F.col("text"), True).alias("plain")))
    values = (filled.join(plain.select("key", F.inline(both)), ["key", "names"])
              .withColumn("place", F.col("at") + F.col("shift") + 1)
              .where("place between 1 and size(plain)")
              .select("key", "item_id", "names", "shift", "value", F.element_at("plain", F.col("place")).alias("other")))
    clashes = (values.groupBy("key", "item_id", "names", "shift", "value").agg(F.count_distinct("other").alias("n"))
               .where("n > 1").select("key", "item_id", "names", "shift").distinct())
    return (runs.join(clashes, ["key", "item_id", "names", "shift"], "left_anti")
            .groupBy("key", "item_id").agg(F.max("windows").alias("windows"))
            .withColumnRenamed("key", key))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contamination(spark.read.parquet(f"{root}/documents.parquet"),
                         spark.read.parquet(f"{root}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")
