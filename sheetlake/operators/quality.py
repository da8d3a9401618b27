"""Row validation, deduplication, the run manifest and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions.numbers import pct_half_up
from sheetlake.functions.text import trim_ws
from sheetlake.operators.snapshots import keyed
from sheetlake.tables import DAY_COLUMNS, ROSTER_COLUMNS, SHEET_KEY

# Rejection reasons, in the order they are reported.
S_NO_MISSING = "S_NO_MISSING"
S_NO_NOT_INTEGER = "S_NO_NOT_INTEGER"
NAMES_MISSING = "NAMES_MISSING"

# Rows that one task compares at a time, on average.
ROWS_PER_TASK = 200_000

MANIFEST_COLUMNS = ["source", "sheet", "processed_at", "partition", "total_rows", "valid_rows",
                    "rejected_rows", "duplicates_removed", "year", "month", "day"]


def _rejections():
    """The rejection tests in reporting order, as (reason, condition) pairs."""
    s_no, names = trim_ws(F.col("s_no")), trim_ws(F.col("names"))
    s_no_missing = F.col("s_no").isNull() | (s_no == F.lit(""))
    return [(S_NO_MISSING, s_no_missing),
            (S_NO_NOT_INTEGER, ~s_no_missing & ~s_no.rlike(r"^[0-9]+\z")),
            (NAMES_MISSING, F.col("names").isNull() | (names == F.lit("")))]


def is_valid():
    """True exactly when a row has no rejection reason."""
    tests = [condition for _, condition in _rejections()]
    return ~(tests[0] | tests[1] | tests[2])


def validate_rows(df: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reasons`` (rejection reasons in a fixed order) to each row."""
    reasons = F.array_compact(F.array(*[F.when(condition, F.lit(reason))
                                        for reason, condition in _rejections()]))
    return (df.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == F.lit(0))
            .select(*df.columns, "valid", "reasons"))


def deduplicate_rows(validated: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid rows with exact repeats removed (NULL equal to NULL).

    The roster columns include source, sheet and the day, so repeats collapse only
    within one sheet and day. Rejected rows never count as duplicates.

    Most rows have no repeat, so they are dealt out first: a task that reads a large file then
    need not hold all its rows.
    """
    columns = columns or ROSTER_COLUMNS
    return validated.where(F.col("valid")).select(*columns).repartition(*columns).dropDuplicates(columns)


def _append_by_day(rows: DataFrame, dest: str, run: str | None) -> None:
    """Append JSON files per day, and per run when it is named."""
    parts = DAY_COLUMNS if run is None else [*DAY_COLUMNS, "run"]
    rows = rows if run is None else rows.withColumn("run", F.lit(run))
    rows.write.mode("append").partitionBy(*parts).json(dest)


def write_rejects(validated: DataFrame, lake_dir: str, run: str | None = None) -> str:
    """Save rejected rows with their reasons under ``validation-reports/``."""
    dest = f"{lake_dir.rstrip('/')}/validation-reports"
    _append_by_day(validated.where(~F.col("valid")).drop("valid"), dest, run)
    return dest


def manifest_partition(year="year", month="month", day="day"):
    """``year=YYYY/month=MM/day=DD`` from the partition columns."""
    return F.concat(F.lit("year="), F.col(year), F.lit("/month="), F.col(month),
                    F.lit("/day="), F.col(day))


def processed_at_for_day(hour: int = 0, minute: int = 30):
    """A run time on the snapshot day itself, in UTC (00:30 by default)."""
    return F.make_timestamp(F.col("year").try_cast("int"), F.col("month").try_cast("int"),
                            F.col("day").try_cast("int"), F.lit(hour), F.lit(minute),
                            F.lit(0), F.lit("UTC"))


def build_manifest(roster: DataFrame, processed_at=None) -> DataFrame:
    """Total, valid, rejected and duplicate counts per source, sheet and day.

    Rows are first reduced to distinct ones with their multiplicity (partial
    aggregation on the map side), then counted per sheet and day, so no group is
    ever materialized. Only a 256-bit digest of a row's own values is shuffled, not its
    texts. ``total = valid + rejected + duplicates`` holds by design.
    """
    key = [*SHEET_KEY, *DAY_COLUMNS]
    # JSON leaves NULL values out, which tells them apart from empty texts.
    values = F.to_json(F.struct(*[c for c in ROSTER_COLUMNS if c not in key]), {"ignoreNullFields": "true"})
    validated = roster.select(*key, is_valid().alias("valid"),
                              F.unhex(F.sha2(values.cast("binary"), 256)).alias("_digest"))
    distinct = validated.groupBy(*key, "_digest", "valid").agg(F.count(F.lit(1)).alias("_n"))
    counts = distinct.groupBy(*SHEET_KEY, *DAY_COLUMNS).agg(
        F.sum("_n").alias("total_rows"),
        F.sum(F.when(~F.col("valid"), F.col("_n")).otherwise(F.lit(0))).alias("rejected_rows"),
        F.count_if("valid").alias("valid_rows"))
    run_time = processed_at if processed_at is not None else processed_at_for_day()
    return counts.select(
        *SHEET_KEY, run_time.alias("processed_at"), manifest_partition().alias("partition"),
        "total_rows", "valid_rows", "rejected_rows",
        (F.col("total_rows") - F.col("rejected_rows") - F.col("valid_rows"))
        .alias("duplicates_removed"), *DAY_COLUMNS)


def write_manifest(manifest: DataFrame, lake_dir: str, columns: list[str],
                   run: str | None = None) -> str:
    """Append manifest rows as JSON, each carrying the column list of its partition."""
    dest = f"{lake_dir.rstrip('/')}/manifest"
    # One row per sheet and day, so one file per day keeps the manifest compact.
    rows = manifest.withColumn("columns", F.array(*[F.lit(c) for c in columns]))
    _append_by_day(rows.repartition(*DAY_COLUMNS), dest, run)
    return dest


def mask_pii(df: DataFrame, columns: list[str], salt: str) -> DataFrame:
    """Replace ``columns`` with the hex SHA-256 of salt + value; NULL stays NULL."""
    masked = {c: F.sha2(F.concat(F.lit(salt), F.col(c)), 256) for c in columns}
    return df.withColumns(masked)


def daily_quality(manifest: DataFrame) -> DataFrame:
    """Manifest sums per day and the valid share as a percentage."""
    sums = manifest.groupBy(*DAY_COLUMNS).agg(
        *[F.sum(c).alias(c) for c in ("valid_rows", "rejected_rows", "duplicates_removed",
                                      "total_rows")])
    return quality_pct(sums)


def quality_pct(sums: DataFrame) -> DataFrame:
    """Attach ``data_quality_pct`` = 100 * valid / total, NULL when total is 0 or NULL."""
    return sums.select(*DAY_COLUMNS, "valid_rows", "rejected_rows", "duplicates_removed",
                       "total_rows",
                       pct_half_up(F.col("valid_rows"), F.col("total_rows"))
                       .alias("data_quality_pct"))


def manifest_view(manifest: DataFrame, year: str = "2026",
                  view_name: str | None = "schema_change_detection") -> DataFrame:
    """Manifest rows of one year, registered as a temporary view when named."""
    rows = (manifest.where(F.col("partition").startswith(f"year={year}"))
            .select("source", "sheet", "processed_at", "partition", "total_rows", "valid_rows",
                    "rejected_rows", "duplicates_removed"))
    if view_name:
        rows.createOrReplaceTempView(view_name)
    return rows


def latest_manifest_runs(manifest: DataFrame) -> DataFrame:
    """Per sheet and day, the run with the latest ``processed_at``.

    Ties go to the greater ``valid_rows``, then ``total_rows``. ``max`` over a
    struct keeps this a partial aggregation.
    """
    best = manifest.groupBy(*SHEET_KEY, *DAY_COLUMNS).agg(
        F.max(F.struct("processed_at", "valid_rows", "total_rows")).alias("_r"))
    return best.select(*SHEET_KEY, *DAY_COLUMNS, F.col("_r.total_rows").alias("manifest_total"),
                       F.col("_r.valid_rows").alias("manifest_valid"))


def manifest_reconciliation(manifest: DataFrame, roster: DataFrame) -> DataFrame:
    """Compare each sheet-day's latest manifest run with counts from the snapshot."""
    runs = latest_manifest_runs(manifest)
    snap = build_manifest(roster).select(*SHEET_KEY, *DAY_COLUMNS,
                                         F.col("total_rows").alias("snapshot_total"),
                                         F.col("valid_rows").alias("snapshot_valid"))
    both = runs.withColumn("_m", F.lit(True)).join(
        snap.withColumn("_s", F.lit(True)), SHEET_KEY + DAY_COLUMNS, "full")
    match = ((F.col("manifest_total") == F.col("snapshot_total"))
             & (F.col("manifest_valid") == F.col("snapshot_valid")))
    status = (F.when(F.col("_s").isNull(), F.lit("NO_SNAPSHOT"))
              .when(F.col("_m").isNull(), F.lit("NO_MANIFEST"))
              .when(F.coalesce(match, F.lit(False)), F.lit("MATCH"))
              .otherwise(F.lit("MISMATCH")))
    return both.select(*SHEET_KEY, *DAY_COLUMNS, "manifest_total", "manifest_valid",
                       "snapshot_total", "snapshot_valid", status.alias("status"))


def key_conflicts(roster: DataFrame) -> DataFrame:
    """Serials on more than one row of a sheet and day, and how much the rows differ.

    Rows are reduced to distinct ones, then to distinct names, then to serials. Most rows have
    no repeat, so they are dealt out first: into more parts the more rows there are, so that a
    task holds as many of them for a large roster as for a small one.
    """
    key = [*SHEET_KEY, "s_no", *DAY_COLUMNS]
    parts = max(1, -(-roster.count() // ROWS_PER_TASK))
    distinct = (keyed(roster).select(*ROSTER_COLUMNS).repartition(parts, *ROSTER_COLUMNS)
                .groupBy(*ROSTER_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    names = (distinct.select(*key, "names", "_n").repartition(parts, *key, "names")
             .groupBy(*key, "names").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows")))
    grouped = names.repartition(parts, *key).groupBy(*key).agg(
        F.sum("_n").alias("rows"), F.sum("_rows").alias("distinct_rows"),
        F.count("names").alias("distinct_names"))
    return grouped.where(F.col("rows") > 1).select(*key, "rows", "distinct_rows",
                                                   "distinct_names")
