"""Scheduled ingest runs that are carried out late, each as if it had started on time.

A lake folder holds the log of runs, the ledger of files taken, a folder for each batch of runs and
the roster's daily partitions. A batch counts only once its runs are logged as done, which is
the last thing that happens. So a stop at any point loses no more than the batch at hand, and the
next call does that one again.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators import ingest, quality, workbooks
from sheetlake.operators.joins import join_small, materialize
from sheetlake.sources import snapshots as store
from sheetlake.sources.refresh import stored_rows
from sheetlake.tables import ROSTER_COLUMNS, SCHEMAS

RUN_LOG = ("event string, run_at timestamp, batch string, new_files bigint, changed_files bigint, "
           "unreadable_files bigint, stored_rows bigint")
VERSION = ["path", "modification_time"]


def scheduled(first_day: str, last_day: str, times: tuple[str, ...]) -> list[str]:
    """The starts of all runs from one day to another, in UTC."""
    first, last = (dt.date.fromisoformat(d) for d in (first_day, last_day))
    return [f"{first + dt.timedelta(n)} {time}:00" for n in range((last - first).days + 1) for time in sorted(times)]


def taken_versions(versions: DataFrame, runs: list[str]) -> DataFrame:
    """Which run takes each version of a file, as ``taken_at``, and whether its path is ``is_new`` then.

    A run takes a path's latest version. One that is replaced before the next run is never taken.
    """
    starts = F.array(*map(F.lit, runs)).cast("array<timestamp>")
    seen = versions.select(*VERSION, "length", F.try_element_at(
        F.filter(starts, lambda r: r >= F.col("modification_time")), F.lit(1)).alias("taken_at"),
        F.expr("lead(modification_time) OVER (PARTITION BY path ORDER BY modification_time)").alias("replaced"))
    taken = seen.where("taken_at IS NOT NULL AND (replaced IS NULL OR replaced > taken_at)").drop("replaced")
    return taken.withColumn("is_new", F.expr("row_number() OVER (PARTITION BY path ORDER BY taken_at) = 1"))


def _in_use(known: DataFrame, runs: list[str]) -> DataFrame:
    """Each of ``runs`` with the readable versions whose rows it stores: a path's last one taken so far."""
    starts = F.array(*map(F.lit, runs)).cast("array<timestamp>")
    spans = known.where("readable").withColumn(
        "until", F.expr("lead(taken_at) OVER (PARTITION BY path ORDER BY taken_at)"))
    return spans.select(*VERSION, "version_rows", F.explode(F.filter(
        starts, lambda r: (r >= F.col("taken_at")) & (F.col("until").isNull() | (r < F.col("until"))))).alias("run_at"))


def _carry_out(versions: DataFrame, taken: DataFrame, runs: list[str], done: list[str], lake: str, table: str) -> None:
    spark, batch = versions.sparkSession, uuid.uuid4().hex
    folder = f"{lake}/batches/{batch}"
    starts = spark.createDataFrame([(r,) for r in runs], "run_at string").select(F.col("run_at").cast("timestamp").alias("run_at"))

    def log(event: str, rows: DataFrame) -> None:
        counts = [F.col(c) if c in rows.columns else F.lit(None).cast("bigint").alias(c)
                  for c in ("new_files", "changed_files", "unreadable_files", "stored_rows")]
        rows.select(F.lit(event).alias("event"), "run_at", F.lit(batch).alias("batch"), *counts).coalesce(1).write.mode(
            "append").parquet(f"{lake}/run_log")

    log("START", starts)
    now = materialize(taken.where(F.col("taken_at").between(*[F.lit(r).cast("timestamp") for r in (runs[0], runs[-1])])))
    # Each version is decoded as a workbook of its own, named by its upload time and path.
    name = F.concat(F.unix_micros("modification_time").cast("string"), F.lit(":"), "path")
    named = join_small(versions, now.select(*VERSION), VERSION, "left_semi").withColumn("path", name)
    decoded = workbooks.stage_decoded(named, f"{folder}/decoded")
    bad = materialize(workbooks.unreadable_workbooks(named, decoded))
    bad.write.json(f"{folder}/unreadable")
    rows = ingest.sheet_roster_rows(workbooks.read_workbooks(named, decoded), runs[0][:10])
    rows.select(F.col("source").alias("version"), "sheet", *ingest.ROSTER_FIELDS).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    sizes = rows.where(quality.is_valid()).distinct().groupBy("version").agg(F.count(F.lit(1)).alias("version_rows"))
    (now.withColumn("version", name).join(bad.select(F.col("path").alias("version"), F.lit(False).alias("ok")), "version", "left")
     .join(sizes, "version", "left").select("version", *VERSION, "length", "taken_at", "is_new", F.coalesce("ok", F.lit(True)).alias("readable"),
                                            F.coalesce("version_rows", F.lit(0)).alias("version_rows"))
     .write.parquet(f"{folder}/versions"))

    parts = [f"{lake}/batches/{b}" for b in [*done, batch]]
    known = materialize(functools.reduce(DataFrame.unionByName, [spark.read.parquet(f"{p}/versions") for p in parts]))
    every = functools.reduce(DataFrame.unionByName, [spark.read.parquet(f"{p}/rows") for p in parts])
    in_use = materialize(_in_use(known, runs))
    last_runs = starts.groupBy(F.to_date("run_at").alias("date")).agg(F.max("run_at").alias("run_at"))
    daily = in_use.join(F.broadcast(last_runs), "run_at").withColumn("version", name).groupBy("version").agg(
        F.collect_list("date").alias("dates"))
    candidates = join_small(every, daily, ["version"]).withColumn("date", F.explode("dates")).select(
        *ingest.ROSTER_FIELDS, F.regexp_replace("version", "^-?[0-9]+:(raw/)?", "").alias("source"), "sheet",
        *[F.date_format("date", f).alias(c) for c, f in (("year", "yyyy"), ("month", "MM"), ("day", "dd"))])
    store.write_snapshot(ingest.snapshot_rows(candidates), table, f"{lake}/team_roster",
                         days=sorted({r[:10] for r in runs}))
    quality.write_rejects(quality.validate_rows(candidates), folder)
    quality.write_manifest(quality.build_manifest(candidates), folder, ROSTER_COLUMNS)
    entered = stored_rows(spark, f"{lake}/ledger", SCHEMAS["file_ledger"])
    ingest.append_ledger(now.join(entered, ingest.FILE_COLUMNS, "left_anti"), f"{lake}/ledger")

    files = known.groupBy(F.col("taken_at").alias("run_at")).agg(
        F.count_if("is_new").alias("new_files"), F.count_if(~F.col("is_new")).alias("changed_files"),
        F.count_if(~F.col("readable")).alias("unreadable_files"))
    stored = in_use.groupBy("run_at").agg(F.sum("version_rows").alias("stored_rows"))
    log("DONE", starts.join(files, "run_at", "left").join(stored, "run_at", "left").fillna(0))


def catch_up(versions: DataFrame, runs: list[str], lake: str, table: str, days_a_batch: int = 31) -> DataFrame:
    """Carry out those of ``runs`` that the log in ``lake`` doesn't have as done; the log of all that are.

    ``versions`` has every stored version of the uploaded workbooks with its ``content``.
    """
    spark: SparkSession = versions.sparkSession
    versions = versions.where(F.lower("path").endswith(".xlsx"))
    taken = materialize(taken_versions(versions, runs))

    def finished() -> tuple[str, list[str]]:
        """The start of the last run done, and the batches so far: a row for each run and no more."""
        log = stored_rows(spark, f"{lake}/run_log", RUN_LOG).where("event = 'DONE'")
        rows = log.select(F.date_format("run_at", "yyyy-MM-dd HH:mm:ss").alias("run_at"), "batch").collect()
        return max((r["run_at"] for r in rows), default=""), sorted({r["batch"] for r in rows})

    pending = [r for r in runs if r > finished()[0]]
    days = sorted({r[:10] for r in pending})
    for at in range(0, len(days), days_a_batch):
        some = [r for r in pending if r[:10] in days[at:at + days_a_batch]]
        _carry_out(versions, taken, some, finished()[1], lake, table)
    return stored_rows(spark, f"{lake}/run_log", RUN_LOG).where("event = 'DONE'").select(
        "run_at", "new_files", "changed_files", "unreadable_files", "stored_rows")
