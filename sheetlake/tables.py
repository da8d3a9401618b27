"""Fixed schemas of the lake's tables and a reader that always applies them.

Reading with an explicit schema keeps zero-padded partition values such as
``month='06'`` as text (schema inference would turn them into the integer 6) and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROSTER_COLUMNS = ["s_no", "names", "skill_set", "domain", "doj",
                  "source", "sheet", "year", "month", "day"]
DAY_COLUMNS = ["year", "month", "day"]
MEMBER_KEY = ["source", "sheet", "s_no"]
SHEET_KEY = ["source", "sheet"]

SCHEMAS = {
    "team_roster": ("s_no string, names string, skill_set string, domain string, doj string, "
                    "source string, sheet string, year string, month string, day string"),
    "service_catalog": ("category string, service_name string, description string, source string, "
                        "sheet string, year string, month string, day string"),
    "ingest_manifest": ("source string, sheet string, processed_at timestamp, partition string, "
                        "total_rows bigint, valid_rows bigint, rejected_rows bigint, "
                        "duplicates_removed bigint, year string, month string, day string"),
    "sheet_rows": "path string, sheet string, row_index bigint, cells array<string>",
    "workbook_files": "path string, modification_time timestamp, length bigint, content binary",
    "workbook_versions": "path string, modification_time timestamp, length bigint, content binary",
    "sheet_uploads": "path string, modification_time timestamp, length bigint",
    "curated_files": "path string, modification_time timestamp, length bigint, content binary",
    "csv_files": "path string, modification_time timestamp, length bigint, content string",
    "file_ledger": "path string, modification_time timestamp, length bigint",
    "column_inventory": ("table_name string, year string, month string, day string, "
                         "column_name string, data_type string, ordinal int"),
    "lake_objects": "key string, size bigint, last_modified timestamp",
    "registered_partitions": ("table_name string, year string, month string, day string, "
                              "location string, registered_at timestamp"),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a lake root holding ``<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the lake's tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
