"""Analytics over the roster: estimates, identity resolution and learned checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetlake.operators import analytics
from sheetlake.plans.history import PARSE_JOIN_DATES_SQL
from sheetlake.tables import read_table


def approx_distinct_members(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct members per snapshot day, within a fraction of a percent."""
    return analytics.approx_distinct_members(read_table(spark, root, "team_roster"))


def approx_sheet_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of rows per sheet for each day."""
    return analytics.approx_sheet_size_quantiles(read_table(spark, root, "team_roster"))


def member_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Member entries from different sheets grouped into people by name and joining date."""
    return analytics.member_identity_clusters(read_table(spark, root, "team_roster"))


def fuzzy_duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Member names within a sheet that are identical or one edit apart."""
    return analytics.fuzzy_duplicate_members(read_table(spark, root, "team_roster"))


def domain_from_skills(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows with blank or placeholder domains filled from their skills."""
    return analytics.domain_from_skills(read_table(spark, root, "team_roster"))


def row_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet's expected daily row count from its history, flagging days that stray."""
    return analytics.row_count_forecast(read_table(spark, root, "team_roster"))


# Names are keyed here without Unicode compatibility forms.
LEAVER_DESTINATIONS_SQL = rf"""
WITH j AS ({PARSE_JOIN_DATES_SQL}),
r AS (SELECT *, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d FROM team_roster),
sh AS (SELECT source, sheet, min(d) AS opened, max(d) AS latest FROM r GROUP BY ALL),
p AS (SELECT trim(regexp_replace(lower(names), '[\s\x{{a0}}]+', ' ', 'g')) AS name_key, join_date,
             r.source, r.sheet, min(d) AS first_day, max(d) AS last_day
      FROM r JOIN j ON r.doj = j.doj WHERE s_no IS NOT NULL AND join_date IS NOT NULL GROUP BY ALL),
s AS (SELECT p.*, opened, latest FROM p JOIN sh ON p.source = sh.source AND p.sheet = sh.sheet
      WHERE name_key <> ''),
o AS (SELECT a.name_key, a.join_date, a.source, a.sheet, a.last_day,
             min(ROW(b.first_day, b.source, b.sheet))
               FILTER (WHERE b.first_day > a.last_day AND b.opened < b.first_day) AS t,
             coalesce(bool_or(b.last_day > a.last_day), false) AS listed
      FROM s a LEFT JOIN s b ON a.name_key = b.name_key AND a.join_date = b.join_date
      WHERE a.latest > a.last_day GROUP BY ALL)
SELECT name_key, join_date, source, sheet, last_day,
       CASE WHEN t IS NOT NULL THEN 'MOVED' WHEN listed THEN 'STILL_LISTED' ELSE 'LEFT' END AS outcome,
       t[2] AS to_source, t[3] AS to_sheet
FROM o
"""


def leaver_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Where everyone who left a sheet went: another team, a sheet they are still on, or away."""
    return analytics.leaver_destinations(read_table(spark, root, "team_roster"))
