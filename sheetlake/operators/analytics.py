"""Estimates, identity resolution and learned checks over the roster snapshots."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetlake.functions.dates import snapshot_date
from sheetlake.functions.text import skill_tokens, trim_ws
from sheetlake.operators.components import connected_components
from sheetlake.operators.history import parse_join_date
from sheetlake.operators.joins import join_small, materialize
from sheetlake.operators.snapshots import keyed
from sheetlake.tables import DAY_COLUMNS, MEMBER_KEY, SHEET_KEY

# ---------------------------------------------------------------------------
# Estimates
# ---------------------------------------------------------------------------


def approx_distinct_members(roster: DataFrame, rsd: float = 0.007) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per day (relative std. error ``rsd``).

    Sketches merge map-side, so a day costs one small register array per task.
    The default uses 2^15 registers: a standard error near 0.57 %, so a 3 % error
    bound holds at more than five standard errors; 2^16 registers cost about 50 %
    more time for a margin that is not needed.
    """
    return keyed(roster).groupBy(*DAY_COLUMNS).agg(
        F.approx_count_distinct(F.struct(*MEMBER_KEY), rsd).cast("double")
        .alias("members_estimate"))


def approx_sheet_size_quantiles(roster: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of rows per sheet for each day.

    Rank error is at most n / ``accuracy``.
    """
    sizes = roster.groupBy(*DAY_COLUMNS, *SHEET_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    q = sizes.groupBy(*DAY_COLUMNS).agg(
        F.percentile_approx("_rows", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select(*DAY_COLUMNS, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------------------
# Identity resolution
# ---------------------------------------------------------------------------


def _name_key_text(name: str | None) -> str | None:
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold().replace("\u00a0", " ")
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Name key: NFKC, case-folded, no-break spaces as spaces, white space collapsed, trimmed."""
    return names.map(_name_key_text)


def _member_name_keys(roster: DataFrame) -> DataFrame:
    """Distinct ``(member, name key)``; the Python key runs once per distinct name."""
    names = keyed(roster).where(F.col("names").isNotNull()).select(*MEMBER_KEY, "names").distinct()
    keys = names.select("names").distinct().withColumn("_key", name_key(F.col("names")))
    return names.join(keys, "names").select(*MEMBER_KEY, "_key").distinct()


def leaver_destinations(roster: DataFrame) -> DataFrame:
    """Whether people who left a sheet MOVED to another, are STILL_LISTED on one, or LEFT.

    A person is a name key and a joining date; people without either are left out. A person
    has left a sheet that delivered again after their last day on it. They moved when a sheet
    that had delivered before first lists them later; the earliest such sheet is named.
    Windows hold one row per person and day, so a name on very many sheets stays small.
    """
    person, day = ["name_key", "join_date"], snapshot_date()
    sheets = roster.groupBy(*SHEET_KEY).agg(F.min(day).alias("_opened"), F.max(day).alias("_latest"))
    listed = keyed(roster).where("names is not null and doj is not null").groupBy(
        "names", "doj", *SHEET_KEY).agg(F.min(day).alias("_from"), F.max(day).alias("last_day"))
    listed = materialize(listed)
    keys = listed.select("names").distinct().withColumn("name_key", name_key(F.col("names")))
    stays = (listed.join(keys, "names").withColumn("join_date", parse_join_date(F.col("doj")))
             .where("name_key != '' and join_date is not null")
             .groupBy(*person, *SHEET_KEY).agg(F.min("_from").alias("_from"),
                                               F.max("last_day").alias("last_day")))
    stays = materialize(join_small(stays, sheets, SHEET_KEY))
    arrivals = stays.groupBy(*person, F.col("_from").alias("_day")).agg(
        F.min(F.when(F.col("_opened") < F.col("_from"), F.struct("_from", *SHEET_KEY))).alias("_to"))
    last_days = stays.select(*person, F.col("last_day").alias("_day"),
                             F.lit(None).cast(arrivals.schema["_to"].dataType).alias("_to"))
    days = arrivals.unionByName(last_days).groupBy(*person, "_day").agg(F.min("_to").alias("_to"))
    by_day = Window.partitionBy(*person).orderBy("_day")
    # The last of a person's days is also their last day on any sheet.
    after = days.select(*person, F.col("_day").alias("last_day"),
                        F.min("_to").over(by_day.rowsBetween(1, Window.unboundedFollowing))
                        .alias("_next"),
                        F.lead("_day").over(by_day).isNotNull().alias("_listed"))
    left = stays.where("_latest > last_day").join(after, [*person, "last_day"])
    outcome = (F.when(F.col("_next").isNotNull(), F.lit("MOVED"))
               .when(F.col("_listed"), F.lit("STILL_LISTED")).otherwise(F.lit("LEFT")))
    return left.select(*person, *SHEET_KEY, "last_day", outcome.alias("outcome"),
                       F.col("_next.source").alias("to_source"), F.col("_next.sheet").alias("to_sheet"))


def member_identity_clusters(roster: DataFrame) -> DataFrame:
    """Connected components of members linked by a shared name key and joining date.

    All members with one name key and date are linked to the least of them, so links grow
    with the members and not with their pairs. Unlinked members are their own cluster.
    """
    members = keyed(roster).select(*MEMBER_KEY).distinct()
    dojs = (keyed(roster).where(F.col("doj").isNotNull() & (F.col("doj") != ""))
            .select(*MEMBER_KEY, "doj").distinct())
    named = _member_name_keys(roster).join(dojs, MEMBER_KEY).select(
        F.struct(*MEMBER_KEY).alias("a"), "_key", "doj")
    named = materialize(named)
    least = named.groupBy("_key", "doj").agg(F.min("a").alias("b"))
    groups = connected_components(named.join(least, ["_key", "doj"]))
    labels = (members.select(F.struct(*MEMBER_KEY).alias("m"))
              .join(groups, F.col("m") == F.col("node"), "left")
              .select("m", F.coalesce("component", "m").alias("label")))
    return labels.select(F.col("m.source").alias("source"), F.col("m.sheet").alias("sheet"),
                         F.col("m.s_no").alias("s_no"),
                         F.col("label.source").alias("cluster_source"),
                         F.col("label.sheet").alias("cluster_sheet"),
                         F.col("label.s_no").alias("cluster_s_no"))


def fuzzy_duplicate_members(roster: DataFrame, max_distance: int = 1) -> DataFrame:
    """Near-identical member names within a sheet, as likely duplicate entries.

    Names compare by their name key. One row per sheet and pair of distinct keys
    at edit distance 1 (``name_a < name_b``), and one row (``name_a = name_b``,
    distance 0) per key shared by two or more members; each row carries the
    member count and least serial on both sides. Candidates come from an
    equi-join on single-deletion variants, which finds every pair within
    distance 1 exactly without comparing all pairs; identical names are grouped
    rather than paired, so output stays linear in the members.
    """
    if max_distance != 1:
        raise ValueError("only edit distance 1 is supported")
    keys = _member_name_keys(roster)
    per_key = keys.groupBy(*SHEET_KEY, "_key").agg(
        F.count(F.lit(1)).alias("members"), F.min("s_no").alias("s_no"))
    same = per_key.where(F.col("members") > 1).select(
        *SHEET_KEY, F.col("_key").alias("name_a"), F.col("_key").alias("name_b"),
        F.lit(0).alias("distance"), F.col("members").alias("members_a"),
        F.col("members").alias("members_b"), F.col("s_no").alias("s_no_a"),
        F.col("s_no").alias("s_no_b"))
    k = F.col("_key")
    deletions = F.transform(F.sequence(F.lit(1), F.length(k)),
                            lambda i: F.concat(F.substring(k, 1, i - 1), F.substring(k, i + 1, 1 << 30)))
    variants = per_key.where(F.length(k) > 0).select(
        *SHEET_KEY, "_key", "members", "s_no",
        F.explode(F.array_distinct(F.concat(F.array(k), deletions))).alias("_v"))
    a = variants.select(*SHEET_KEY, "_v", F.col("_key").alias("name_a"),
                        F.col("members").alias("members_a"), F.col("s_no").alias("s_no_a"))
    b = variants.select(*SHEET_KEY, "_v", F.col("_key").alias("name_b"),
                        F.col("members").alias("members_b"), F.col("s_no").alias("s_no_b"))
    pairs = (a.join(b, SHEET_KEY + ["_v"]).where(F.col("name_a") < F.col("name_b"))
             .drop("_v").dropDuplicates(SHEET_KEY + ["name_a", "name_b"]))
    near = pairs.withColumn("distance", F.levenshtein("name_a", "name_b")).where(
        F.col("distance") <= max_distance)
    columns = [*SHEET_KEY, "name_a", "name_b", "distance", "members_a", "members_b", "s_no_a",
               "s_no_b"]
    return near.select(*columns).unionByName(same.select(*columns))


# ---------------------------------------------------------------------------
# Learned checks
# ---------------------------------------------------------------------------

# Domain values read as "not given".
UNUSABLE_DOMAINS = ["", "n/a", "na", "none", "null", "-", "unknown", "tbd"]


def domain_label(col):
    """Comparable domain class: trimmed and lower-cased; NULL when unusable."""
    key = F.lower(trim_ws(col))
    return F.when(key.isin(*UNUSABLE_DOMAINS), F.lit(None)).otherwise(key)


def train_domain_model(rows: DataFrame, smoothing: float = 1.0):
    """Multinomial naive Bayes over skill tokens: ``(labels, token_weights)``.

    ``rows`` has ``skill_set``, ``label`` and ``display``. ``labels`` holds per
    label its log prior, the log weight of a token never seen with it, and its
    most common display name; ``token_weights`` holds per (token, label) the gain
    over that unseen weight. All statistics come from one aggregation: each
    document adds one marker row (token NULL, carrying its display name) besides
    its distinct tokens. The result is small (labels x vocabulary) and stored once.
    """
    docs = rows.where(F.col("label").isNotNull()).select(
        "label", "display", F.array_distinct(skill_tokens(F.col("skill_set"))).alias("_t"))
    exploded = docs.select("label", "display", F.explode(
        F.concat(F.array(F.lit(None).cast("string")), F.coalesce("_t", F.array().cast(
            "array<string>")))).alias("token"))
    stats = materialize(exploded.groupBy(
        "label", "token", F.when(F.col("token").isNull(), F.col("display")).alias("_display"))
        .agg(F.count(F.lit(1)).alias("_n")))
    counts = stats.where(F.col("token").isNotNull()).select("label", "token", "_n")
    vocab = counts.select("token").distinct().count()
    markers = stats.where(F.col("token").isNull())
    per_label = markers.groupBy("label").agg(
        F.sum("_n").alias("_docs"), F.max_by("_display", F.struct("_n", "_display")).alias("display"))
    totals = counts.groupBy("label").agg(F.sum("_n").alias("_tokens"))
    per_label = per_label.join(totals, "label", "left").fillna(0, ["_tokens"])
    total_docs = F.sum("_docs").over(Window.partitionBy())
    labels = per_label.select(
        "label", "display", F.log(F.col("_docs") / total_docs).alias("log_prior"),
        F.log(F.lit(smoothing) / (F.col("_tokens") + F.lit(smoothing * vocab))).alias("log_unseen"))
    weights = counts.select("token", "label",
                            F.log((F.col("_n") + F.lit(smoothing)) / F.lit(smoothing)).alias("gain"))
    return labels, weights


def predict_domains(texts: DataFrame, labels: DataFrame, weights: DataFrame) -> DataFrame:
    """Most likely label per distinct ``skill_set`` text: ``(skill_set, predicted, score)``.

    A token adds to a label's score only if the label was seen with it. So a text's best
    label either shares a token with it, found by a join on the token, or is the best for
    texts of that many unseen tokens, computed once per number of tokens. No text is paired
    with every label.
    """
    tokens = texts.select("skill_set", F.array_distinct(skill_tokens(F.col("skill_set"))).alias("_t"))
    tokens = tokens.withColumn("_n", F.when(F.col("_t").isNull(), 0).otherwise(F.size("_t")))
    # Distinct token counts of texts: a short list of small numbers, whatever the number of texts.
    lengths = [r["_n"] for r in tokens.select("_n").distinct().collect()]
    base = F.col("log_prior") + F.col("_n").cast("double") * F.col("log_unseen")
    unseen = (labels.withColumn("_n", F.explode(F.lit(lengths).cast("array<int>")))
              .groupBy("_n").agg(F.max(F.struct(base.alias("score"), "display")).alias("_s")))
    gains = (tokens.select("skill_set", "_n", F.explode("_t").alias("token"))
             .join(weights, "token")
             .groupBy("skill_set", "_n", "label").agg(F.sum("gain").alias("_g")))
    seen = gains.join(labels, "label").select(
        "skill_set", F.struct((base + F.col("_g")).alias("score"), "display").alias("_s"))
    best = (seen.unionByName(tokens.join(unseen, "_n").select("skill_set", "_s"))
            .groupBy("skill_set").agg(F.max("_s").alias("_s")))
    return best.select("skill_set", F.col("_s.display").alias("predicted"),
                       F.col("_s.score").alias("score"))


def domain_from_skills(roster: DataFrame) -> DataFrame:
    """Every roster row with ``domain_filled``: the given domain, or one predicted from skills.

    The model trains on distinct members' (skills, domain) with a usable domain;
    rows whose domain is blank or a placeholder get the most likely domain for
    their skill text (the most common domain when they have no skills).
    """
    rows = roster.withColumn("label", domain_label(F.col("domain"))).withColumn(
        "display", trim_ws(F.col("domain")))
    train = keyed(rows).where(F.col("label").isNotNull()).select(
        *MEMBER_KEY, "skill_set", "label", "display").distinct()
    labels, weights = train_domain_model(train)
    needed = rows.where(F.col("label").isNull()).select(
        F.coalesce("skill_set", F.lit("")).alias("skill_set")).distinct()
    predicted = predict_domains(needed, labels, weights)
    filled = join_small(rows.withColumn("_text", F.coalesce("skill_set", F.lit(""))),
                        predicted.withColumnRenamed("skill_set", "_text"), ["_text"], "left")
    return filled.select(
        "s_no", "names", "skill_set", "domain", "doj", "source", "sheet", *DAY_COLUMNS,
        F.when(F.col("label").isNotNull(), F.col("display")).otherwise(F.col("predicted"))
        .alias("domain_filled"),
        F.when(F.col("label").isNotNull(), F.lit("GIVEN")).otherwise(F.lit("PREDICTED"))
        .alias("domain_source"))


def row_count_forecast(roster: DataFrame, history_days: int = 7, min_history: int = 3,
                       z: float = 3.0, min_band: float = 0.2) -> DataFrame:
    """Expected daily row count per sheet from its recent history, and days that stray.

    The expectation is the mean of the sheet's previous ``history_days``
    delivered days; a day is flagged when it leaves mean +/- max(z * std,
    ``min_band`` * mean, 1). Sheets need ``min_history`` earlier days first.
    """
    counts = roster.groupBy(*SHEET_KEY, *DAY_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
    past = (Window.partitionBy(*SHEET_KEY).orderBy(*DAY_COLUMNS)
            .rowsBetween(-history_days, -1))
    stats = counts.select("*", F.avg("row_count").over(past).alias("expected_count"),
                          F.stddev_pop("row_count").over(past).alias("_std"),
                          F.count("row_count").over(past).alias("_n"))
    band = F.greatest(F.lit(z) * F.coalesce("_std", F.lit(0.0)),
                      F.lit(min_band) * F.col("expected_count"), F.lit(1.0))
    lower, upper = F.col("expected_count") - band, F.col("expected_count") + band
    status = (F.when(F.col("_n") < min_history, F.lit("LEARNING"))
              .when(F.col("row_count") < lower, F.lit("ANOMALY_LOW"))
              .when(F.col("row_count") > upper, F.lit("ANOMALY_HIGH"))
              .otherwise(F.lit("NORMAL")))
    return stats.select(*SHEET_KEY, *DAY_COLUMNS, "row_count",
                        F.round("expected_count", 2).alias("expected_count"),
                        F.round(lower, 2).alias("lower_bound"), F.round(upper, 2).alias("upper_bound"),
                        status.alias("status"))


__all__ = [
    "approx_distinct_members", "approx_sheet_size_quantiles", "domain_from_skills",
    "fuzzy_duplicate_members", "member_identity_clusters", "name_key", "predict_domains",
    "row_count_forecast", "train_domain_model",
]
