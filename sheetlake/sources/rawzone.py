"""Uploaded files read straight from storage with Spark's ``binaryFile`` source.

The result has the shape of the ``workbook_files`` and ``csv_files`` tables, so
every ingest job runs the same on a folder of uploads. Listing selects only the
metadata columns, which ``binaryFile`` serves without reading file contents.
Paths are made relative to the folder and decoded, so spaces stay spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _case_free_glob(suffix: str) -> str:
    """``*.xlsx`` -> ``*.[xX][lL][sS][xX]`` so the suffix matches in any case."""
    return "*" + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix)


def relative_path(path_col: str, folder: str, prefix: str) -> Column:
    """``prefix`` and the path below ``folder``, of a column with full paths."""
    base = folder.rstrip("/") + "/"
    local = F.regexp_replace(F.col(path_col), r"^file:(//)?", "")
    base_local = base[len("file:"):].lstrip("/") if base.startswith("file:") else base.lstrip("/")
    rel = F.regexp_replace(F.regexp_replace(local, "^/+", ""),
                           rf"^\Q{base_local}\E", "")
    return F.concat(F.lit(prefix), rel)


def list_uploads(spark: SparkSession, folder: str, suffix: str = ".xlsx",
                 prefix: str = "raw/") -> DataFrame:
    """``(path, modification_time, length)`` of files under ``folder`` ending in ``suffix``.

    The suffix matches in any case; subfolders are searched. ``path`` is
    ``prefix`` plus the path below ``folder``. File contents are not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", _case_free_glob(suffix)).load(folder))
    return files.select(relative_path("path", folder, prefix).alias("path"),
                        F.col("modificationTime").alias("modification_time"), "length")


def read_uploads(spark: SparkSession, folder: str, suffix: str = ".xlsx", prefix: str = "raw/",
                 as_text: bool = False) -> DataFrame:
    """Files under ``folder`` with their contents, shaped like the uploaded-file tables.

    ``content`` is binary, or UTF-8 text with ``as_text`` (as for processed CSVs).
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", _case_free_glob(suffix)).load(folder))
    content = F.col("content").cast("string") if as_text else F.col("content")
    return files.select(relative_path("path", folder, prefix).alias("path"),
                        F.col("modificationTime").alias("modification_time"), "length",
                        content.alias("content"))
