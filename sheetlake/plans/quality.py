"""Data-quality reports: validation, deduplication, the run manifest and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetlake.operators import quality
from sheetlake.session import run_dir
from sheetlake.tables import ROSTER_COLUMNS, SCHEMAS, read_table

# Personal columns masked by default, and the salt a deployment replaces.
PII_COLUMNS = ["names"]
PII_SALT = "lake-salt"

_TRIM = "' ' || chr(9) || chr(13) || chr(10)"
_ROSTER = "s_no, names, skill_set, domain, doj, source, sheet, year, month, day"

VALIDATE_ROWS_SQL = f"""
WITH t AS (SELECT *, trim(s_no, {_TRIM}) AS ts, trim(names, {_TRIM}) AS tn FROM team_roster),
r AS (SELECT *, list_filter([
        CASE WHEN s_no IS NULL OR ts = '' THEN 'S_NO_MISSING' END,
        CASE WHEN s_no IS NOT NULL AND ts <> '' AND NOT regexp_full_match(ts, '[0-9]+')
             THEN 'S_NO_NOT_INTEGER' END,
        CASE WHEN names IS NULL OR tn = '' THEN 'NAMES_MISSING' END], lambda x: x IS NOT NULL)
        AS reasons FROM t)
SELECT {_ROSTER}, len(reasons) = 0 AS valid, reasons FROM r
"""


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every roster row with ``valid`` and its rejection reasons; rejects are saved."""
    validated = quality.validate_rows(read_table(spark, root, "team_roster"))
    quality.write_rejects(validated, run_dir(spark, "validate_rows"))
    return validated


DEDUPLICATE_ROWS_SQL = f"""
SELECT DISTINCT {_ROSTER} FROM ({VALIDATE_ROWS_SQL}) WHERE valid
"""


def deduplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid roster rows with exact repeats removed within each sheet and day."""
    return quality.deduplicate_rows(quality.validate_rows(read_table(spark, root, "team_roster")))


BUILD_MANIFEST_SQL = f"""
WITH v AS ({VALIDATE_ROWS_SQL}),
d AS (SELECT {_ROSTER}, valid, count(*) AS n FROM v GROUP BY ALL),
c AS (SELECT source, sheet, year, month, day, CAST(sum(n) AS BIGINT) AS total_rows,
             CAST(sum(n) FILTER (WHERE NOT valid) AS BIGINT) AS rejected,
             count(*) FILTER (WHERE valid) AS valid_rows
      FROM d GROUP BY source, sheet, year, month, day)
SELECT source, sheet,
       CAST(year || '-' || month || '-' || day || ' 00:30:00' AS TIMESTAMP) AS processed_at,
       'year=' || year || '/month=' || month || '/day=' || day AS partition,
       total_rows, valid_rows, coalesce(rejected, 0) AS rejected_rows,
       total_rows - coalesce(rejected, 0) - valid_rows AS duplicates_removed, year, month, day
FROM c
"""


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Run manifest counts per sheet and day, written as JSON and read back."""
    manifest = quality.build_manifest(read_table(spark, root, "team_roster"))
    dest = quality.write_manifest(manifest, run_dir(spark, "build_manifest"), ROSTER_COLUMNS)
    schema = SCHEMAS["ingest_manifest"]
    return spark.read.schema(schema).json(dest).select(*quality.MANIFEST_COLUMNS)


MASK_PII_SQL = f"""
SELECT s_no, CASE WHEN names IS NULL THEN NULL ELSE sha256('{PII_SALT}' || names) END AS names,
       skill_set, domain, doj, source, sheet, year, month, day
FROM team_roster
"""


def mask_pii(spark: SparkSession, root: str) -> DataFrame:
    """The roster with personal columns replaced by salted hashes."""
    return quality.mask_pii(read_table(spark, root, "team_roster"), PII_COLUMNS, PII_SALT)


DAILY_QUALITY_SQL = """
WITH s AS (SELECT year, month, day, CAST(sum(valid_rows) AS BIGINT) AS valid_rows,
                  CAST(sum(rejected_rows) AS BIGINT) AS rejected_rows,
                  CAST(sum(duplicates_removed) AS BIGINT) AS duplicates_removed,
                  CAST(sum(total_rows) AS BIGINT) AS total_rows
           FROM ingest_manifest GROUP BY year, month, day)
SELECT *, CAST(sign(valid_rows) * ((abs(valid_rows) * 20000 + total_rows)
               // (2 * nullif(total_rows, 0))) AS DOUBLE) / 100 AS data_quality_pct
FROM s
"""


def daily_quality(spark: SparkSession, root: str) -> DataFrame:
    """Manifest totals per day with the valid share as a percentage."""
    return quality.daily_quality(read_table(spark, root, "ingest_manifest"))


MANIFEST_VIEW_SQL = """
SELECT source, sheet, processed_at, partition, total_rows, valid_rows, rejected_rows,
       duplicates_removed
FROM ingest_manifest WHERE starts_with(partition, 'year=2026')
"""


def manifest_view(spark: SparkSession, root: str) -> DataFrame:
    """The 2026 manifest rows, registered as the view ``schema_change_detection``."""
    return quality.manifest_view(read_table(spark, root, "ingest_manifest"), "2026")


MANIFEST_RECONCILIATION_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY source, sheet, year, month, day
             ORDER BY processed_at DESC NULLS LAST, valid_rows DESC NULLS LAST,
                      total_rows DESC NULLS LAST) AS rn FROM ingest_manifest),
m AS (SELECT source, sheet, year, month, day, total_rows AS manifest_total,
             valid_rows AS manifest_valid FROM r WHERE rn = 1),
s AS (SELECT source, sheet, year, month, day, total_rows AS snapshot_total,
             valid_rows AS snapshot_valid FROM ({BUILD_MANIFEST_SQL}))
SELECT coalesce(m.source, s.source) AS source, coalesce(m.sheet, s.sheet) AS sheet,
       coalesce(m.year, s.year) AS year, coalesce(m.month, s.month) AS month,
       coalesce(m.day, s.day) AS day, manifest_total, manifest_valid, snapshot_total,
       snapshot_valid,
       CASE WHEN s.source IS NULL THEN 'NO_SNAPSHOT' WHEN m.source IS NULL THEN 'NO_MANIFEST'
            WHEN manifest_total = snapshot_total AND manifest_valid = snapshot_valid THEN 'MATCH'
            ELSE 'MISMATCH' END AS status
FROM m FULL OUTER JOIN s ON m.source = s.source AND m.sheet = s.sheet AND m.year = s.year
 AND m.month = s.month AND m.day = s.day
"""


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The latest manifest run per sheet and day against counts from the snapshot."""
    return quality.manifest_reconciliation(read_table(spark, root, "ingest_manifest"),
                                           read_table(spark, root, "team_roster"))


KEY_CONFLICTS_SQL = f"""
WITH d AS (SELECT {_ROSTER}, count(*) AS n FROM team_roster WHERE s_no IS NOT NULL GROUP BY ALL)
SELECT source, sheet, s_no, year, month, day, CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_rows, count(DISTINCT names) AS distinct_names
FROM d GROUP BY source, sheet, s_no, year, month, day HAVING sum(n) > 1
"""


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Serials on more than one row of a sheet and day, and how much those rows differ."""
    return quality.key_conflicts(read_table(spark, root, "team_roster"))
