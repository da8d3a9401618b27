"""Ingest jobs: decoded sheets, processed CSVs and workbooks into the lake.

Jobs that write put their output in a fresh run folder under the session's shared
root (see :mod:`sheetlake.session`) and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators import csvfiles, ingest, quality, sheets, trends, workbooks
from sheetlake.operators.joins import join_small, materialize
from sheetlake.sources import snapshots as store
from sheetlake.functions.text import csv_record
from sheetlake.operators.sheets import header_names
from sheetlake.sources.catalogtables import register_tables, unique_table_names, use_database
from sheetlake.sources.files import file_status, write_text_targets
from sheetlake.sources.refresh import refresh_day, stored_rows
from sheetlake.sources.runs import catch_up, scheduled
from sheetlake.session import run_dir
from sheetlake.tables import ROSTER_COLUMNS, SCHEMAS, read_table

# The run date a day's ingest stores its partition under.
RUN_DATE = "2026-06-22"

_SHEET_FIRST = """
f AS (SELECT path, sheet, min(row_index) AS fi, count(*) AS n FROM sheet_rows GROUP BY path, sheet),
t AS (SELECT r.path, r.sheet, r.row_index, r.cells,
             (r.row_index = f.fi AND len(list_filter(r.cells, lambda x: x IS NOT NULL)) <= 1) AS title,
             f.n - CASE WHEN EXISTS (SELECT 1 FROM sheet_rows x WHERE x.path = r.path
                        AND x.sheet = r.sheet AND x.row_index = f.fi
                        AND len(list_filter(x.cells, lambda y: y IS NOT NULL)) <= 1) THEN 1 ELSE 0 END
                 AS kept
      FROM sheet_rows r JOIN f ON r.path = f.path AND r.sheet = f.sheet)
"""

DROP_TITLE_ROWS_SQL = f"""
WITH {_SHEET_FIRST}
SELECT path, sheet, row_index, cells FROM t WHERE NOT title
"""

DROP_SHORT_SHEETS_SQL = f"""
WITH {_SHEET_FIRST}
SELECT path, sheet, row_index, cells FROM t WHERE NOT title AND kept >= 2
"""


def drop_title_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows without each sheet's title row."""
    return sheets.drop_title_rows(read_table(spark, root, "sheet_rows"))


def drop_short_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows after title removal, without sheets left shorter than two rows."""
    return sheets.trim_sheets(read_table(spark, root, "sheet_rows"))


ROUTE_SHEETS_SQL = r"""
WITH s AS (SELECT DISTINCT path, sheet, regexp_replace(path, '^raw/', '') AS rel FROM sheet_rows),
q AS (SELECT path, sheet, regexp_extract(rel, '^(.*)/[^/]*$', 1) AS folder,
             replace(regexp_replace(regexp_extract(rel, '([^/]*)$', 1), '\.[^.]*$', ''), ' ', '_')
               || '/' || replace(sheet, ' ', '_') AS tail FROM s),
t AS (SELECT path, sheet, CASE WHEN folder = '' THEN tail ELSE folder || '/' || tail END AS target
      FROM q)
SELECT path, sheet, target, count(*) OVER (PARTITION BY target) > 1 AS collides FROM t
"""


def route_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet's routed output folder, flagging sheets whose targets collide."""
    return sheets.route_sheets(read_table(spark, root, "sheet_rows"))


_HEADER_NAMES = rf"""
WITH {_SHEET_FIRST},
k AS (SELECT path, sheet, row_index, cells FROM t WHERE NOT title AND kept >= 2),
h AS (SELECT path, sheet, arg_min(cells, row_index) AS cells, min(row_index) AS hi
      FROM k GROUP BY path, sheet),
e AS (SELECT path, sheet, hi, cells, generate_subscripts(cells, 1) AS position FROM h),
n AS (SELECT path, sheet, hi, CAST(position AS INTEGER) AS position, cells[position] AS header,
             replace(replace(regexp_replace(lower(cells[position]),
                     '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g'), ' ', '_'), '.', '_') AS nm
      FROM e),
u AS (SELECT *, CASE WHEN nm IS NULL OR nm = '' THEN 'unnamed_' || position ELSE nm END AS base
      FROM n),
c AS (SELECT *, row_number() OVER (PARTITION BY path, sheet, base ORDER BY position) - 1 AS dup
      FROM u),
names AS (SELECT path, sheet, hi, position, header,
                 CASE WHEN dup = 0 THEN base ELSE base || '_' || dup END AS column_name FROM c)
"""

NORMALIZE_COLUMNS_SQL = _HEADER_NAMES + """
SELECT path, sheet, position, header, column_name FROM names
"""

PROMOTE_HEADERS_SQL = _HEADER_NAMES + """
SELECT k.path, k.sheet, k.row_index, names.column_name,
       CASE WHEN names.position <= len(k.cells) THEN k.cells[names.position] END AS value
FROM k JOIN names ON k.path = names.path AND k.sheet = names.sheet AND k.row_index > names.hi
"""


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet's header cells as unique, normalized column names."""
    return sheets.normalize_columns(sheets.trim_sheets(read_table(spark, root, "sheet_rows")))


def promote_headers(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed sheets as named cells, the first kept row naming the columns."""
    return sheets.promote_headers(sheets.trim_sheets(read_table(spark, root, "sheet_rows")))


WRITE_SHEET_CSV_SQL = ROUTE_SHEETS_SQL.replace(
    "SELECT path, sheet, target, count(*) OVER (PARTITION BY target) > 1 AS collides FROM t", """,
w AS (SELECT target, arg_max(path, (path, sheet)) AS path, arg_max(sheet, (path, sheet)) AS sheet
      FROM t GROUP BY target)
SELECT w.target, r.row_index,
       array_to_string(list_transform(r.cells, lambda x: CASE WHEN x IS NULL THEN ''
           WHEN regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"'
           ELSE x END), ',') AS record
FROM sheet_rows r JOIN w ON r.path = w.path AND r.sheet = w.sheet""")


def write_sheet_csv(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet row as a CSV record at its target; one CRLF file per target is written."""
    records = sheets.sheet_records(read_table(spark, root, "sheet_rows"))
    written = write_text_targets(records, run_dir(spark, "write_sheet_csv"), ".csv")
    written.write.mode("overwrite").parquet(run_dir(spark, "write_sheet_csv_log"))
    return records


_ROSTER_FIELDS = ["s_no", "names", "skill_set", "domain", "doj"]
_TRIM = "' ' || chr(9) || chr(13) || chr(10)"

DAILY_SNAPSHOT_INGEST_SQL = _HEADER_NAMES + f""",
p AS (SELECT k.path, k.sheet, k.row_index, names.column_name AS c,
             CASE WHEN names.position <= len(k.cells) THEN k.cells[names.position] END AS v
      FROM k JOIN names ON k.path = names.path AND k.sheet = names.sheet AND k.row_index > names.hi),
w AS (SELECT path, sheet, row_index,
             {", ".join(f"max(v) FILTER (WHERE c = '{f}') AS {f}" for f in _ROSTER_FIELDS)}
      FROM p GROUP BY path, sheet, row_index)
SELECT DISTINCT s_no, names, skill_set, domain, doj, regexp_replace(path, '^raw/', '') AS source,
       sheet, '2026' AS year, '06' AS month, '22' AS day
FROM w
WHERE s_no IS NOT NULL AND regexp_full_match(trim(s_no, {_TRIM}), '[0-9]+')
  AND names IS NOT NULL AND trim(names, {_TRIM}) <> ''
"""


def daily_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The run date's validated, deduplicated roster partition from decoded sheets.

    Steps, in order: store the partition (replacing an earlier run of the day),
    save rejected rows with reasons, write the day's manifest, and append the
    ingested workbooks to the ledger last, so a failed run can simply be repeated.
    """
    return _ingest_sheets(spark, root, run_dir(spark, "daily_snapshot_ingest"))


def _ingest_sheets(spark: SparkSession, root: str, lake: str) -> DataFrame:
    sheet_rows = read_table(spark, root, "sheet_rows")
    # Stage the day's candidate rows once; the partition, rejects and manifest all read them.
    ingest.sheet_roster_rows(sheet_rows, RUN_DATE).write.parquet(f"{lake}/_candidates")
    stored = _store_days(spark, lake, [RUN_DATE])
    uploads = read_table(spark, root, "sheet_uploads")
    taken = uploads.join(sheet_rows.select("path").distinct(), "path", "left_semi")
    ingest.append_ledger(taken, f"{lake}/file_ledger")
    return stored


def _store_days(spark: SparkSession, lake: str, days: list[str]) -> DataFrame:
    """Store the candidate rows staged under ``lake`` as the partitions of ``days``.

    Rejected rows and the manifest are written too.
    """
    candidates = spark.read.schema(SCHEMAS["team_roster"]).parquet(f"{lake}/_candidates")
    table = store.safe_table_name("roster_" + lake.rsplit("/", 1)[-1])
    stored = store.write_snapshot(ingest.snapshot_rows(candidates), table, f"{lake}/team_roster",
                                  days=days)
    quality.write_rejects(quality.validate_rows(candidates), lake)
    quality.write_manifest(quality.build_manifest(candidates), lake, ROSTER_COLUMNS)
    return stored


UPLOAD_OUTCOMES_SQL = _HEADER_NAMES + f""",
p AS (SELECT k.path, k.sheet, k.row_index, names.column_name AS c,
             CASE WHEN names.position <= len(k.cells) THEN k.cells[names.position] END AS v
      FROM k JOIN names ON k.path = names.path AND k.sheet = names.sheet AND k.row_index > names.hi),
w AS (SELECT path, sheet, row_index,
             {", ".join(f"max(v) FILTER (WHERE c = '{f}') AS {f}" for f in _ROSTER_FIELDS)}
      FROM p GROUP BY path, sheet, row_index),
v AS (SELECT *, coalesce(regexp_full_match(trim(s_no, {_TRIM}), '[0-9]+') AND trim(names, {_TRIM}) <> '',
                         false) AS ok FROM w),
o AS (SELECT u.path, u.modification_time, u.length,
             (SELECT count(DISTINCT sheet) FROM sheet_rows r WHERE r.path = u.path) AS sheets,
             (SELECT count(DISTINCT sheet) FROM k WHERE k.path = u.path) AS kept_sheets,
             (SELECT count(DISTINCT ROW(sheet, s_no, names, skill_set, domain, doj)) FROM v
              WHERE v.path = u.path AND ok) AS stored_rows,
             (SELECT count(*) FROM v WHERE v.path = u.path AND NOT ok) AS rejected_rows
      FROM sheet_uploads u)
SELECT *, CASE WHEN sheets = 0 THEN 'NO_SHEETS' WHEN kept_sheets = 0 THEN 'NO_DATA'
               WHEN stored_rows = 0 THEN 'ALL_REJECTED' ELSE 'STORED' END AS outcome
FROM o
"""


def upload_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of each uploaded workbook, after its rows are stored.

    Every upload not yet in the ledger is entered there last, also those without usable rows.
    """
    lake = run_dir(spark, "upload_outcomes")
    _ingest_sheets(spark, root, lake)
    uploads = read_table(spark, root, "sheet_uploads")
    ledger = spark.read.schema(SCHEMAS["file_ledger"]).parquet(f"{lake}/file_ledger")
    outcomes = materialize(ingest.upload_outcomes(uploads, read_table(spark, root, "sheet_rows"), RUN_DATE))
    ingest.append_ledger(materialize(ingest.incremental_files(outcomes, ledger)), f"{lake}/file_ledger")
    return outcomes


# The days whose partitions are rebuilt from stored workbook versions.
REBUILD_DAYS = ("2026-05-18", "2026-07-03")


def rebuild_snapshots(spark: SparkSession, root: str,
                      between: tuple[str, str] = REBUILD_DAYS) -> DataFrame:
    """The roster partitions of all days ``between`` two, rebuilt from every stored workbook version.

    Each day takes a workbook's last readable version uploaded by then. Every version is decoded
    once, and its rows are stored for all days it was in use.
    """
    lake = run_dir(spark, "rebuild_snapshots")
    versions = read_table(spark, root, "workbook_versions")
    # Each version is decoded as a workbook of its own, named by its upload time and path.
    stamp = F.unix_micros("modification_time").cast("string")
    named = versions.withColumn("path", F.concat(stamp, F.lit(":"), "path"))
    decoded = workbooks.stage_decoded(named, f"{lake}/_decoded")
    unreadable = workbooks.unreadable_workbooks(named, decoded)
    unreadable.write.json(f"{lake}/unreadable")
    readable = (versions.select("path", "modification_time", stamp.alias("_stamp"))
                .where(F.lower("path").endswith(".xlsx"))
                .withColumn("_version", F.concat("_stamp", F.lit(":"), "path"))
                .join(unreadable.select(F.col("path").alias("_version")), "_version", "left_anti"))
    in_use = ingest.versions_in_use(readable, *between).select(
        F.concat(stamp, F.lit(":"), "path").alias("source"), "days")
    rows = ingest.sheet_roster_rows(workbooks.read_workbooks(named, decoded), between[0])
    daily = join_small(rows, in_use, ["source"]).withColumn("_day", F.explode("days"))
    daily.select(*[F.col(c) for c in _ROSTER_FIELDS],
                 F.regexp_replace("source", "^[0-9]+:(raw/)?", "").alias("source"), "sheet",
                 *[F.date_format("_day", f).alias(c) for c, f in
                   (("year", "yyyy"), ("month", "MM"), ("day", "dd"))]
                 ).write.parquet(f"{lake}/_candidates")
    first, last = [dt.date.fromisoformat(day) for day in between]
    days = [str(first + dt.timedelta(n)) for n in range((last - first).days + 1)]
    return _store_days(spark, lake, days)


def catch_up_runs(spark: SparkSession, root: str, lake: str | None = None,
                  between: tuple[str, str] = ("2026-05-18", "2026-07-03"),
                  times: tuple[str, ...] = ("00:30", "06:30", "12:30")) -> DataFrame:
    """Every scheduled ingest run that is due, each as if it had started on time; the log of all runs.

    With the same ``lake`` folder, a call goes on after the last finished run of an earlier one.
    """
    lake = lake or run_dir(spark, "catch_up_runs")
    table = store.safe_table_name("roster_" + lake.rsplit("/", 1)[-1])
    return catch_up(read_table(spark, root, "workbook_versions"), scheduled(*between, times), lake, table)


PUBLISH_CHECKED_SNAPSHOTS_SQL = """
WITH RECURSIVE d AS (
  SELECT year, month, day, count(*) AS n, row_number() OVER (ORDER BY year, month, day) AS i
  FROM team_roster WHERE s_no IS NOT NULL GROUP BY year, month, day),
g AS (
  SELECT i, CAST(NULL AS BIGINT) AS base, true AS ok, n AS kept, concat_ws('-', year, month, day) AS served
  FROM d WHERE i = 1
  UNION ALL
  SELECT i, base, ok, CASE WHEN ok THEN n ELSE base END, CASE WHEN ok THEN today ELSE served END
  FROM (SELECT d.i, g.kept AS base, 5 * d.n >= 4 * g.kept AND 2 * d.n <= 3 * g.kept AS ok, d.n,
               concat_ws('-', d.year, d.month, d.day) AS today, g.served
        FROM g JOIN d ON d.i = g.i + 1))
SELECT year, month, day, n AS row_count, base AS baseline_count,
       CASE WHEN ok THEN 'PUBLISHED' ELSE 'HELD' END AS status, served AS served_day
FROM d JOIN g ON d.i = g.i
"""


def publish_checked_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Publish the days whose size passes the gate; readers keep the last good one otherwise.

    Held days are stored apart, so that they can be released later.
    """
    lake = run_dir(spark, "publish_checked_snapshots")
    roster = read_table(spark, root, "team_roster")
    gate = materialize(trends.size_gate(roster))
    store.publish_days(roster, gate, store.safe_table_name("roster_" + lake.rsplit("/", 1)[-1]), lake)
    return gate


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Store every roster day as its own partition and return the stored table."""
    lake = run_dir(spark, "write_snapshot")
    table = store.safe_table_name("roster_" + lake.rsplit("/", 1)[-1])
    return store.write_snapshot(read_table(spark, root, "team_roster"), table,
                                f"{lake}/team_roster")


def export_result(spark: SparkSession, root: str) -> DataFrame:
    """The daily headcount saved as CSV with a header, read back."""
    result = trends.daily_headcount(read_table(spark, root, "team_roster"))
    return store.export_csv(result, run_dir(spark, "export_result"))


def read_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Every convertible processed CSV in long form under its own header."""
    return csvfiles.read_csv_files(read_table(spark, root, "csv_files"))


def scan_audit_csv(spark: SparkSession, root: str) -> DataFrame:
    """The processed CSV zone as one roster table by column name."""
    return csvfiles.scan_audit_csv(csvfiles.read_csv_files(read_table(spark, root, "csv_files")))


def infer_types(spark: SparkSession, root: str) -> DataFrame:
    """One inferred type per column of each convertible CSV."""
    return csvfiles.infer_types(csvfiles.parsed_once(read_table(spark, root, "csv_files")))


MIRROR_PATHS_SQL = r"""
SELECT path, regexp_replace(regexp_replace(path, '^processed/', 'curated-parquet/'),
                            '\.[cC][sS][vV]$', '.parquet') AS dest
FROM csv_files WHERE lower(path) LIKE '%.csv'
"""


def mirror_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each processed CSV's curated Parquet path."""
    return csvfiles.mirror_paths(read_table(spark, root, "csv_files"))


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Each processed CSV as converted (with rows) or failed (with the reason); failures logged."""
    report = csvfiles.ingest_report(read_table(spark, root, "csv_files"))
    report.where(F.col("status") == "FAILED").write.mode("overwrite").json(
        run_dir(spark, "ingest_report_failures"))
    return report


def csv_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Convert every processed CSV to Snappy Parquet at its mirrored path.

    Failed files are logged and skipped; the result lists every file with its
    destination, status and row count.
    """
    files = read_table(spark, root, "csv_files")
    lake = run_dir(spark, "csv_to_parquet")
    parsed = csvfiles.stage_parsed(files, f"{lake}/_parsed")
    written = csvfiles.write_parquet_files(files, lake, parsed)
    written.write.mode("overwrite").parquet(f"{lake}/_written")
    report = file_status(parsed)
    report.where(F.col("status") == "FAILED").write.mode("overwrite").json(f"{lake}/_failed")
    dests = csvfiles.mirror_paths(files)
    return report.join(dests, "path").select(
        "path", "dest", "status", F.when(F.col("status") == "CONVERTED", F.col("rows"))
        .alias("rows"))


def read_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row of every readable uploaded workbook; unreadable ones are reported."""
    files = read_table(spark, root, "workbook_files")
    lake = run_dir(spark, "read_workbooks")
    decoded = workbooks.stage_decoded(files, f"{lake}/_decoded")
    workbooks.unreadable_workbooks(files, decoded).write.mode("overwrite").json(
        f"{lake}/_unreadable")
    return workbooks.read_workbooks(files, decoded)


def workbook_to_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every workbook split into one CSV per kept sheet at its routed path."""
    files = read_table(spark, root, "workbook_files")
    lake = run_dir(spark, "workbook_to_csv")
    decoded = workbooks.stage_decoded(files, f"{lake}/_decoded")
    workbooks.unreadable_workbooks(files, decoded).write.mode("overwrite").json(
        f"{lake}/_unreadable")
    rows = workbooks.workbook_sheets_to_csv(files, decoded)
    records = rows.select("target", "row_index", csv_record(F.col("cells")).alias("record"))
    write_text_targets(records, lake).write.mode("overwrite").parquet(f"{lake}/_written")
    return rows


def uploads_to_tables(spark: SparkSession, root: str, lake: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Every uploaded workbook as typed tables, one for each sheet, readable by name.

    Sheets are also written as CSV files. Unreadable workbooks and sheets whose place another
    one took are reported. A run over the same ``lake`` folder and ``database`` replaces the tables
    of an earlier one; without them, each run has its own. Returns the columns of all tables.
    """
    lake = lake or run_dir(spark, "uploads_to_tables")
    # What a run reads back itself is its own; only files that readers use are replaced.
    work = run_dir(spark, "uploads_to_tables_work")
    files = read_table(spark, root, "workbook_files")
    decoded = workbooks.stage_decoded(files, f"{work}/decoded")
    workbooks.unreadable_workbooks(files, decoded).write.json(f"{work}/unreadable")
    kept, routes = workbooks.routed_sheets(decoded)
    routes = materialize(routes)
    routes.where("NOT wins").select("path", "sheet", "target").write.json(f"{work}/replaced")
    rows = materialize(workbooks.workbook_sheets_to_csv(files, routed=(kept, routes)))
    records = rows.select(F.concat(F.lit("processed/"), "target").alias("target"), "row_index",
                          csv_record(F.col("cells")).alias("record"))
    write_text_targets(records, lake).write.parquet(f"{work}/written_csv")

    heads = rows.where("row_index = 0").select(F.col("target").alias("path"), F.col("cells").alias("header"))
    layout = header_names(heads, ["path"]).groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("c")).select("path", F.col("c.column_name").alias("columns"))
    data = rows.where("row_index > 0").select(F.col("target").alias("path"), F.col("row_index").alias("row_number"), "cells")
    types = materialize(csvfiles.column_types(data, layout))
    dest = F.concat(F.lit("curated-parquet/"), F.regexp_replace("path", r"\.csv$", ".parquet"))
    csvfiles.write_tables(data, csvfiles.table_plans(types, dest), lake).write.parquet(f"{work}/written_tables")
    written = spark.read.parquet(f"{work}/written_tables").where("dest IS NOT NULL")

    database = database or store.safe_table_name("uploads_" + lake.rsplit("/", 1)[-1])
    use_database(spark, database)
    plans = unique_table_names(csvfiles.table_plans(types, dest).join(written.select("path"), "path"), "path")
    register_tables(spark, (
        (f"{store.quote(database)}.{store.quote(table['table'])}", list(zip(table["columns"], table["types"])), f"{lake}/{table['dest']}")
        for table in plans.select("table", "columns", "types", "dest").toLocalIterator()))
    return types.join(written, "path").select(F.col("dest").alias("table_path"), "position", "column_name", "data_type",
                                              "rows", "non_missing")


INCREMENTAL_INGEST_SQL = """
WITH c AS (SELECT path, modification_time, length FROM workbook_files
           UNION ALL SELECT path, modification_time, length FROM csv_files)
SELECT c.path, c.modification_time, c.length,
       CASE WHEN EXISTS (SELECT 1 FROM file_ledger l WHERE l.path = c.path) THEN 'CHANGED'
            ELSE 'NEW' END AS change
FROM c WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.path = c.path
                         AND l.modification_time = c.modification_time AND l.length = c.length)
"""


# The day the refresh jobs fill: the first day after the stored snapshots.
REFRESH_DATE = "2026-07-04"


def incremental_ingest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Take every uploaded file that is new or changed since the ledger into the lake; these files.

    Workbooks go to the day's roster partition and manifest, CSV files to Parquet; files of other
    kinds have nothing to store. A file enters the ledger only after that, so a run that stopped is
    repeated for the files it had not entered. Files that can't be read stay out of it and are
    listed again. A run over the same ``lake`` folder goes on from its ledger; without one, each
    run has its own.
    """
    lake = lake or run_dir(spark, "incremental_ingest")
    books, csvs = read_table(spark, root, "workbook_files"), read_table(spark, root, "csv_files")
    given = read_table(spark, root, "file_ledger").select(*ingest.FILE_COLUMNS)
    taken = stored_rows(spark, f"{lake}/file_ledger", SCHEMAS["file_ledger"]).select(*ingest.FILE_COLUMNS)
    found = materialize(ingest.incremental_files(
        books.select(*ingest.FILE_COLUMNS).unionByName(csvs.select(*ingest.FILE_COLUMNS)), given.unionByName(taken)))

    new_csvs = join_small(csvs, found.select(*ingest.FILE_COLUMNS), ingest.FILE_COLUMNS, "left_semi", stored=True)
    converted = materialize(csvfiles.write_parquet_files(new_csvs, lake)).where("dest IS NOT NULL")
    others = found.where(~F.lower("path").rlike(r"\.(csv|xlsx)$")).select("path")
    ingest.append_ledger(found.join(converted.select("path").unionByName(others), "path", "left_semi"), f"{lake}/file_ledger")
    refresh_day(books, given, spark.createDataFrame([], SCHEMAS["team_roster"]), REFRESH_DATE, lake,
                store.safe_table_name("roster_" + lake.rstrip("/").rsplit("/", 1)[-1]))
    return found


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The lake's daily job: new or changed workbooks into the day's roster partition.

    Unchanged workbooks are not decoded again; their rows are carried forward from
    their latest stored day. Rejects, the manifest and the ledger are written too.
    """
    lake = run_dir(spark, "daily_refresh")
    table = store.safe_table_name("roster_" + lake.rsplit("/", 1)[-1])
    return refresh_day(read_table(spark, root, "workbook_files"),
                       read_table(spark, root, "file_ledger"),
                       read_table(spark, root, "team_roster"), REFRESH_DATE, lake, table)
