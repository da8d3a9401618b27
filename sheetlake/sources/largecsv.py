"""Reading CSV files of any size in parts, each by a task of its own.

A quoted field may hold line breaks, so what a line means depends on whether it begins inside
quotes, and that on all lines before it. Each part of a file is therefore first read under both
assumptions, which gives how it ends under each. Going through the parts of a file in order then
tells how each really begins, and all are parsed at once. A record that crosses parts is put
together from its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators.joins import join_small, materialize
from sheetlake.sources.csvtext import EMPTY, TOO_MANY_FIELDS, UNCLOSED_QUOTE, split_records
from sheetlake.sources.files import BATCH_ROWS
from sheetlake.sources.rawzone import list_uploads, relative_path

PART = ["path", "part"]
# A piece has the text of a record that crosses parts; its owner is the part where the record begins.
PIECE = "path string, part bigint, owner bigint, position bigint, cells array<string>, piece string"


def _ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends inside quotes, if it begins ``inside`` them or at a record's start."""
    if '"' not in line:
        return inside
    # The line break keeps a mark at the line's start from being taken for the file's.
    return split_records(("\n\"" if inside else "\n") + line)[1]


def _survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How each part ends for either beginning, and whether a record open at its start ends in it."""
    found: dict = {}
    for pdf in batches:
        for path, part, line in zip(pdf["path"], pdf["part"], pdf["value"]):
            outside, inside, closes = found.get((path, part), (False, True, False))
            inside = _ends_inside(line, inside)
            found[path, part] = _ends_inside(line, outside), inside, closes or not inside
    yield pd.DataFrame([(*key, *ends) for key, ends in found.items()], columns=[*PART, "outside", "inside", "closes"])


def _beginnings(parts: pd.DataFrame) -> pd.DataFrame:
    """The ``owner`` of the record that is open where each part of one file begins; -1 for none."""
    owner, out = -1, []
    for row in parts.sort_values("part").itertuples():
        out.append((row.path, row.part, owner))
        if owner < 0:
            owner = row.part if row.outside else -1
        elif row.closes:
            owner = row.part if row.inside else -1
    out.append((out[0][0], None, owner))
    return pd.DataFrame(out, columns=[*PART, "owner"]).astype({"part": "Int64"})


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of each part in order, and pieces of those that cross its borders."""
    out: list[tuple] = []
    at, owner, position, inside = None, -1, 0, False
    held: list[str] = []

    def finish() -> None:
        nonlocal owner, position
        if not held:
            return
        text = "\n".join(held) + "\n"
        held.clear()
        if owner >= 0 or inside:
            out.append((*at, owner if owner >= 0 else at[1], position, None, text))
            owner = -1
            return
        for cells in split_records(text if at[1] == 0 and position == 0 else "\n" + text)[0]:
            out.append((*at, None, position, cells, None))
            position += 1

    for pdf in batches:
        for path, part, begins, line in zip(pdf["path"], pdf["part"], pdf["owner"], pdf["value"]):
            if (path, part) != at:
                finish()
                at, owner, position, inside = (path, part), begins, 0, begins >= 0
            inside = _ends_inside(line, inside)
            held.append(line)
            if not inside:
                finish()
        if len(out) >= BATCH_ROWS:
            yield pd.DataFrame(out, columns=["path", "part", "owner", "position", "cells", "piece"]).astype({"owner": "Int64"})
            out = []
    finish()
    yield pd.DataFrame(out, columns=["path", "part", "owner", "position", "cells", "piece"]).astype({"owner": "Int64"})


def parse_large_csv_files(spark: SparkSession, folder: str, prefix: str = "processed/") -> DataFrame:
    """Every ``.csv`` file under ``folder`` as header, data and status rows.

    The rows are those of :func:`sheetlake.sources.files.parse_csv_files`, so all that takes parsed
    files takes these too. ``spark.sql.files.maxPartitionBytes`` sets the size of a part. Memory
    holds one record at a time, whatever the size of the file.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[cC][sS][vV]")
             .option("lineSep", "\n").text(folder)
             .select(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("full"),
                     F.col("_metadata.file_block_start").alias("part"), "value")
             .select(relative_path("full", folder, prefix).alias("path"), "part", "value"))
    ends = lines.mapInPandas(_survey, "path string, part bigint, outside boolean, inside boolean, closes boolean")
    begins = materialize(ends.groupBy("path").applyInPandas(_beginnings, "path string, part bigint, owner bigint"))

    ordered = (join_small(lines.withColumn("line", F.monotonically_increasing_id()), begins.where("part IS NOT NULL"), PART)
               .sortWithinPartitions(*PART, "line").select(*PART, "owner", "value"))
    parsed = materialize(ordered.mapInPandas(_parse, PIECE))

    def put_together(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("part")
        first = pieces.iloc[0]
        records = split_records("".join(pieces["piece"]) if first.part == 0 and first.position == 0
                                else "\n" + "".join(pieces["piece"]))[0]
        return pd.DataFrame([(first.path, first.part, first.position + i, cells) for i, cells in enumerate(records)],
                            columns=[*PART, "position", "cells"])

    columns = [*PART, "position", "cells"]
    crossing = parsed.where("piece IS NOT NULL").groupBy("path", "owner").applyInPandas(
        put_together, "path string, part bigint, position bigint, cells array<string>")
    records = parsed.where("piece IS NULL").select(*columns).unionByName(crossing)
    before = records.groupBy(*PART).agg(F.count(F.lit(1)).alias("n")).select(*PART, F.expr(
        "sum(n) OVER (PARTITION BY path ORDER BY part) - n").alias("before"))
    numbered = materialize(join_small(records, before, PART).select(
        "path", (F.col("before") + F.col("position")).alias("row_number"), "cells"))

    facts = numbered.groupBy("path").agg(F.max(F.when(F.col("row_number") == 0, F.size("cells"))).alias("width"),
                                         F.max(F.size("cells")).alias("widest"), F.max("row_number").alias("rows"))
    unclosed = begins.where("part IS NULL AND owner >= 0").select("path", F.lit(True).alias("unclosed"))
    status = materialize(list_uploads(spark, folder, ".csv", prefix).select("path").join(facts, "path", "left").join(
        unclosed, "path", "left").select("path", "rows", F.when(F.col("unclosed"), UNCLOSED_QUOTE).when(
            F.col("rows").isNull(), EMPTY).when(F.col("widest") > F.col("width"), TOO_MANY_FIELDS).alias("reason")))
    kept = join_small(numbered, status.where("reason IS NULL").select("path"), ["path"])
    header = F.col("row_number") == 0
    return kept.select(
        "path", F.when(header, "header").otherwise("data").alias("kind"), "row_number",
        F.when(header, F.col("cells")).otherwise(F.transform("cells", lambda c: F.nullif(c, F.lit("")))).alias("cells"),
        F.lit(None).cast("string").alias("reason")).unionByName(status.select(
            "path", F.lit("status").alias("kind"), F.when(F.col("reason").isNull(), F.col("rows")).alias("row_number"),
            F.lit(None).cast("array<string>").alias("cells"), "reason"))
