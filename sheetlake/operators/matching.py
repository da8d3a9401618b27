"""Matching free-text skills against a catalog: keyword pairs, rankings and coverage."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions.text import skill_tokens, top_token_list
from sheetlake.operators.joins import BROADCAST_MAX_ROWS, join_small, measured_small
from sheetlake.operators.snapshots import keyed, latest_day_per_sheet, month_rows
from sheetlake.tables import DAY_COLUMNS, SHEET_KEY

# Cloud keywords the keyword join pairs members and services on.
CLOUD_KEYWORDS = ["azure", "aws", "docker"]


def keyword_mask(col, keywords: list[str]):
    """Bit ``i`` set when keyword ``i`` occurs, as a substring, in the lower-cased text."""
    lowered = F.lower(col)
    return sum((F.when(lowered.contains(k), F.lit(1 << i)).otherwise(F.lit(0))
                for i, k in enumerate(keywords)), F.lit(0))


def _explode_bits(mask_col: str, keywords: list[str]):
    bits = F.array(*[F.lit(1 << i) for i in range(len(keywords))])
    return F.explode(F.filter(bits, lambda b: b.bitwiseAND(F.col(mask_col)) > 0))


def keyword_join(roster: DataFrame, services: DataFrame, year: str = "2026", month: str = "06",
                 keywords: list[str] | None = None,
                 max_broadcast_rows: int = BROADCAST_MAX_ROWS, salts: int = 256) -> DataFrame:
    """Pair keyed roster rows with services sharing a keyword in skills and service name.

    Each side carries a bit mask of the keywords it contains and is exploded to
    one row per keyword bit; the sides meet in an equi-join on the bit, and a
    pair is kept only on the lowest bit the two masks share, so a pair sharing
    two keywords appears once while repeated rows still give repeated pairs.
    The join key has only a few values, so the catalog side is broadcast when
    its size check passes; otherwise the roster side is salted into ``salts``
    buckets and the catalog replicated once per bucket, which spreads each
    keyword over that many tasks.
    """
    keywords = keywords or CLOUD_KEYWORDS
    left = (keyed(month_rows(roster, year, month))
            .select(F.col("names").alias("team_member"), "domain",
                    keyword_mask(F.col("skill_set"), keywords).alias("_lm"))
            .where(F.col("_lm") > 0)
            .withColumn("_kw", _explode_bits("_lm", keywords)))
    right = (month_rows(services, year, month).where(F.col("service_name").isNotNull())
             .select(F.col("category").alias("service_category"), "service_name",
                     keyword_mask(F.col("service_name"), keywords).alias("_rm"))
             .where(F.col("_rm") > 0)
             .withColumn("_kw", _explode_bits("_rm", keywords)))
    if measured_small(right, max_broadcast_rows):
        pairs = left.join(F.broadcast(right), "_kw")
    else:
        left = left.withColumn("_salt", F.pmod(F.xxhash64("team_member", "domain", "_lm"),
                                               F.lit(salts)))
        right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        pairs = left.join(right, ["_kw", "_salt"])
    shared = F.col("_lm").bitwiseAND(F.col("_rm"))
    lowest_shared = shared.bitwiseAND(-shared)
    return pairs.where(F.col("_kw") == lowest_shared).select(
        "team_member", "domain", "service_category", "service_name")


def top_tokens(roster: DataFrame, year: str = "2026", month: str = "06", k: int = 20,
               min_length: int = 3) -> DataFrame:
    """The ``k`` skills held by the most distinct member names in a month.

    Case-sensitive; ties are broken by skill in code-point order. The distinct
    count runs as a two-level aggregation, so a skill held by a third of all rows
    still arrives at its final task as a handful of partial counts.
    """
    tokens = (keyed(month_rows(roster, year, month))
              .select("names", F.explode(top_token_list(F.col("skill_set"))).alias("skill"))
              .where(F.length("skill") >= min_length))
    counts = tokens.groupBy("skill").agg(F.count_distinct("names").alias("team_members_with_skill"))
    return counts.orderBy(F.col("team_members_with_skill").desc(), F.col("skill").asc()).limit(k)


def approx_top_skills(roster: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalized skill tokens over all keyed rows.

    A token counts once per row holding it. Counts come from a map-side combined
    aggregation, which at this cardinality is cheaper than a sketch and exact, so
    the estimates carry no error.
    """
    tokens = keyed(roster).select(F.explode(F.array_distinct(skill_tokens(F.col("skill_set"))))
                                  .alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).cast("double").alias("count_estimate"))
    return counts.orderBy(F.col("count_estimate").desc(), F.col("token").asc()).limit(k)


def team_skill_matrix(roster: DataFrame) -> DataFrame:
    """Per sheet and skill token, distinct serials holding it on the sheet's latest day."""
    latest = latest_day_per_sheet(roster)
    rows = join_small(keyed(roster), latest, SHEET_KEY + DAY_COLUMNS, "left_semi")
    tokens = rows.select(*SHEET_KEY, "s_no",
                         F.explode(F.array_distinct(skill_tokens(F.col("skill_set"))))
                         .alias("token"))
    return tokens.groupBy(*SHEET_KEY, "token").agg(F.count_distinct("s_no").alias("members"))


# ---------------------------------------------------------------------------
# Catalog coverage: which service names occur in any member's skill text.
# ---------------------------------------------------------------------------

def _like_regex(name: str) -> re.Pattern:
    """Regex finding LIKE pattern ``%name%``: ``%`` any run, ``_`` any one character."""
    parts = []
    for ch in name:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return re.compile("".join(parts), re.DOTALL)


def _anchor(name: str, like: bool) -> str:
    """The longest literal run every match must contain."""
    if not like:
        return name
    return max(re.split(r"[%_]", name), key=len)


def _matcher(names: list[str], like: bool):
    """Build a function text -> set of names it matches, around an Aho-Corasick automaton."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    by_anchor: dict[str, list[str]] = {}
    wild: list[tuple[str, int]] = []
    for name in names:
        anchor = _anchor(name, like)
        if anchor:
            by_anchor.setdefault(anchor, []).append(name)
        else:
            wild.append((name, name.count("_") if like else 0))
    for anchor, group in by_anchor.items():
        automaton.add_word(anchor, group)
    has_words = len(by_anchor) > 0
    if has_words:
        automaton.make_automaton()
    regexes = {n: _like_regex(n) for group in by_anchor.values() for n in group} if like else {}

    def match(text: str) -> set[str]:
        found = {name for name, need in wild if len(text) >= need}
        if has_words:
            for _, group in automaton.iter(text):
                for name in group:
                    if name in found:
                        continue
                    if not like or regexes[name].search(text):
                        found.add(name)
        return found

    return match


def names_found_in_texts(texts: DataFrame, names: DataFrame, like: bool = True,
                         chunk_rows: int = 200_000) -> DataFrame:
    """Distinct ``name`` values found in any ``text``.

    ``like`` reads each name as the LIKE pattern ``%name%`` with ``%`` and ``_``
    as wildcards and nothing escaped; otherwise a name must occur literally. An
    empty name is found in any text. Names travel to every task in chunks of
    checked size; each task runs one Aho-Corasick pass per text over the names'
    literal anchors and verifies wildcard patterns only on anchor hits, so the
    work grows with the text, not with texts times names.
    """
    names = names.select(F.col("name")).where(F.col("name").isNotNull()).distinct()
    total = names.count()
    chunks = max(1, -(-total // chunk_rows))
    context = texts.sparkSession.sparkContext
    found = None
    for chunk in range(chunks):
        part = names.where(F.pmod(F.xxhash64("name"), F.lit(chunks)) == chunk) if chunks > 1 else names
        # Bounded by chunk_rows, which is what makes shipping it to every executor safe;
        # a broadcast variable sends it once per executor rather than once per task.
        shared = context.broadcast([r["name"] for r in part.collect()])

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            match = _matcher(shared.value, like)
            seen: set[str] = set()
            for pdf in batches:
                for text in pdf["text"]:
                    if text is not None:
                        seen |= match(text)
            yield pd.DataFrame({"name": sorted(seen)}, dtype=object)

        hits = texts.select("text").mapInPandas(scan, "name string")
        found = hits if found is None else found.unionByName(hits)
    return found.distinct()


def coverage_gaps(services: DataFrame, roster: DataFrame, year: str = "2026", month: str = "06",
                  literal: bool = False) -> DataFrame:
    """Mark each catalog row COVERED when some keyed member's skills mention it, else GAP.

    Matching ignores case. By default the service name is a LIKE pattern (``%``
    and ``_`` are wildcards); ``literal`` requires plain containment.
    """
    svc = (month_rows(services, year, month).where(F.col("service_name").isNotNull())
           .select("category", "service_name", F.lower("service_name").alias("_name")))
    texts = (keyed(month_rows(roster, year, month)).where(F.col("skill_set").isNotNull())
             .select(F.lower("skill_set").alias("text")).distinct())
    covered = names_found_in_texts(texts, svc.select(F.col("_name").alias("name")),
                                   like=not literal)
    covered = covered.select(F.col("name").alias("_name"), F.lit(True).alias("_hit"))
    flagged = join_small(svc, covered, "_name", "left")
    return flagged.select("category", "service_name",
                          F.when(F.col("_hit"), F.lit("COVERED")).otherwise(F.lit("GAP"))
                          .alias("coverage_status"))
