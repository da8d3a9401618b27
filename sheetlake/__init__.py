"""sheetlake: a PySpark library for spreadsheet-fed data lakes.

Workbooks and CSV files are ingested into daily, date-partitioned Parquet
snapshots. DataFrame operators then diff the snapshots, track daily trends and
data quality, flag row-count anomalies, match free-text skills against a
service catalog, and keep the lake's catalog and schemas current.

Every operator is a plain ``DataFrame -> DataFrame`` function, so it composes
with ``df.transform`` and runs wherever Spark runs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions this package hands to executors (decoders, parsers, matchers, writers)
# travel by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
