"""Roster and service-catalog reports: listings, diffs, trends, drift and matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetlake.operators import matching, snapshots, trends
from sheetlake.tables import read_table

# Default report parameters: the month under review and the days compared.
YEAR, MONTH = "2026", "06"
BEFORE_DAY, AFTER_DAY = "2026-06-22", "2026-06-24"
ON_DAY = "2026-06-23"


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "team_roster")


def _services(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_catalog")


ROSTER_LISTING_SQL = """
SELECT s_no AS serial_no, names AS team_member, skill_set, domain, doj AS date_of_joining,
       source, sheet, year, month, day
FROM team_roster WHERE year = '2026' AND month = '06' AND s_no IS NOT NULL
"""


def roster_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every keyed roster row of the month, one per snapshot day."""
    return snapshots.roster_listing(_roster(spark, root), YEAR, MONTH)


SERVICE_LISTING_SQL = """
SELECT category, service_name, description, source, sheet, year, month, day
FROM service_catalog WHERE year = '2026' AND month = '06'
"""


def service_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every service catalog row of the month."""
    return snapshots.month_rows(_services(spark, root), YEAR, MONTH)


_KEYED_DAY = ("SELECT * FROM team_roster WHERE year = '{y}' AND month = '{m}' AND day = '{d}'"
              " AND s_no IS NOT NULL")

ADDED_ROWS_SQL = f"""
SELECT a.s_no, a.names AS new_member, a.skill_set, a.domain, a.doj, a.source, a.sheet,
       a.year, a.month, a.day AS onboarded_day
FROM ({_KEYED_DAY.format(y='2026', m='06', d='24')}) a
WHERE NOT EXISTS (SELECT 1 FROM team_roster b
                  WHERE b.year = '2026' AND b.month = '06' AND b.day = '22'
                    AND b.source = a.source AND b.sheet = a.sheet AND b.s_no = a.s_no)
"""


def added_rows(spark: SparkSession, root: str) -> DataFrame:
    """Members on the later day but not the earlier one: onboarded."""
    return snapshots.added_rows(_roster(spark, root), BEFORE_DAY, AFTER_DAY)


REMOVED_ROWS_SQL = f"""
SELECT b.s_no, b.names AS offboarded_member, b.skill_set, b.domain, b.source, b.sheet,
       b.year, b.month, b.day AS last_seen_day
FROM ({_KEYED_DAY.format(y='2026', m='06', d='22')}) b
WHERE NOT EXISTS (SELECT 1 FROM team_roster a
                  WHERE a.year = '2026' AND a.month = '06' AND a.day = '24'
                    AND a.source = b.source AND a.sheet = b.sheet AND a.s_no = b.s_no)
"""


def removed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Members on the earlier day but not the later one: offboarded."""
    return snapshots.removed_rows(_roster(spark, root), BEFORE_DAY, AFTER_DAY)


SNAPSHOT_DIFF_SQL = f"""
SELECT s_no, new_member AS member_name, domain, source, sheet, 'ONBOARDED' AS status
FROM ({ADDED_ROWS_SQL})
UNION ALL
SELECT s_no, offboarded_member AS member_name, domain, source, sheet, 'OFFBOARDED' AS status
FROM ({REMOVED_ROWS_SQL})
"""


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Who joined and who left between the two days, in one list with a status."""
    return snapshots.snapshot_diff(_roster(spark, root), BEFORE_DAY, AFTER_DAY)


MEMBER_STATUS_BETWEEN_DAYS_SQL = """
WITH k AS (SELECT * FROM team_roster WHERE s_no IS NOT NULL AND year = '2026' AND month = '06'
           AND day IN ('22', '24')),
m AS (SELECT source, sheet, s_no, bool_or(day = '24') AS a, bool_or(day = '22') AS b,
             min(names) FILTER (WHERE day = '24') AS an, min(names) FILTER (WHERE day = '22') AS bn
      FROM k GROUP BY source, sheet, s_no)
SELECT source, sheet, s_no,
       CASE WHEN a AND b THEN 'NO CHANGE' WHEN a THEN 'ONBOARDED' ELSE 'OFFBOARDED' END AS status,
       CASE WHEN a THEN an ELSE bn END AS member_name
FROM m
"""


def member_status_between_days(spark: SparkSession, root: str) -> DataFrame:
    """Every member seen on either day, classified by presence."""
    return snapshots.member_status_between_days(_roster(spark, root), BEFORE_DAY, AFTER_DAY)


DAILY_HEADCOUNT_SQL = """
SELECT year, month, day, count(*) AS total_members, count(DISTINCT domain) AS domains_covered,
       count(*) FILTER (WHERE skill_set IS NOT NULL AND skill_set <> '') AS members_with_skills
FROM team_roster WHERE s_no IS NOT NULL GROUP BY year, month, day
"""


def daily_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Keyed rows, distinct domains and rows with skills per snapshot day."""
    return trends.daily_headcount(_roster(spark, root))


SNAPSHOT_ON_SQL = """
SELECT s_no, names, skill_set, domain, doj, source, sheet FROM team_roster
WHERE year = '2026' AND month = '06' AND day = '23' AND s_no IS NOT NULL
"""


def snapshot_on(spark: SparkSession, root: str) -> DataFrame:
    """The keyed roster as it stood on one day."""
    return snapshots.snapshot_on(_roster(spark, root), ON_DAY)


_DAY_COUNTS = ("SELECT year, month, day, count(*) AS c FROM team_roster WHERE s_no IS NOT NULL "
               "GROUP BY year, month, day")

DAILY_CHANGE_SQL = f"""
WITH d AS ({_DAY_COUNTS}),
p AS (SELECT *, lag(c) OVER (ORDER BY year, month, day) AS pc FROM d)
SELECT year, month, day, c AS current_count, pc AS previous_count, c - pc AS change FROM p
"""


def daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Each day's keyed count beside the previous snapshot's and the difference."""
    return trends.daily_change(_roster(spark, root))


DAILY_DISTRIBUTION_SQL = """
SELECT year, month, day,
       coalesce(nullif(trim(domain, ' ' || chr(9) || chr(13) || chr(10)), ''), 'Not Specified')
           AS domain,
       count(*) AS member_count
FROM team_roster WHERE s_no IS NOT NULL GROUP BY year, month, day, team_roster.domain
"""


def daily_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Keyed rows per day and raw domain value, blank ones labelled Not Specified."""
    return trends.daily_distribution(_roster(spark, root))


DAILY_DISTRIBUTION_MERGED_SQL = """
SELECT year, month, day,
       coalesce(nullif(trim(domain, ' ' || chr(9) || chr(13) || chr(10)), ''), 'Not Specified')
           AS domain,
       count(*) AS member_count
FROM team_roster WHERE s_no IS NOT NULL GROUP BY ALL
"""


def daily_distribution_merged(spark: SparkSession, root: str) -> DataFrame:
    """Keyed rows per day and cleaned domain label, all blank forms merged."""
    return trends.daily_distribution(_roster(spark, root), merge_blanks=True)


DAILY_SERVICES_SQL = """
SELECT year, month, day, count(*) AS service_count, count(DISTINCT category) AS categories
FROM service_catalog WHERE category IS NOT NULL GROUP BY year, month, day
"""


def daily_services(spark: SparkSession, root: str) -> DataFrame:
    """Service rows and distinct categories per catalog upload day."""
    return trends.daily_services(_services(spark, root))


SNAPSHOT_PRESENCE_SQL = """
SELECT 'Column structure check' AS check_type,
       CASE WHEN NOT EXISTS (SELECT 1 FROM team_roster WHERE year = '2026' AND month = '06'
                             AND day = '22') THEN 'No previous data'
            WHEN NOT EXISTS (SELECT 1 FROM team_roster WHERE year = '2026' AND month = '06'
                             AND day = '23') THEN 'No current data'
            ELSE 'Run ETL validation report for column details' END AS result
"""


def snapshot_presence(spark: SparkSession, root: str) -> DataFrame:
    """Whether the roster has a snapshot for the previous and the current day."""
    return trends.snapshot_presence(_roster(spark, root), "2026-06-22", "2026-06-23")


ROW_COUNT_ANOMALIES_SQL = f"""
WITH d AS ({_DAY_COUNTS}),
p AS (SELECT *, lag(c) OVER (ORDER BY year, month, day) AS pc FROM d)
SELECT year, month, day, c AS row_count, pc AS prev_count,
       CAST(sign(c - pc) * ((abs(c - pc) * 20000 + pc) // (2 * nullif(pc, 0))) AS DOUBLE) / 100
           AS pct_change,
       CASE WHEN pc IS NULL THEN 'FIRST RUN'
            WHEN c < pc * 0.8 THEN '⚠ ANOMALY: Row count dropped >20%'
            WHEN c > pc * 1.5 THEN '⚠ ANOMALY: Row count increased >50%'
            ELSE '✓ NORMAL' END AS status
FROM p
"""


def row_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose keyed count dropped over 20% or rose over 50% from the last snapshot."""
    return trends.row_count_anomalies(_roster(spark, root))


_DRIFT_SELECT = """
SELECT c.s_no, c.names, c.source, c.sheet, p.domain AS old_domain, c.domain AS new_domain,
       'DOMAIN CHANGED' AS change_type, c.year, c.month, c.day AS detected_on_day
FROM team_roster c JOIN team_roster p
  ON c.source = p.source AND c.sheet = p.sheet AND c.s_no = p.s_no
"""

ATTRIBUTE_DRIFT_SQL = _DRIFT_SELECT + """
 AND c.year = p.year AND c.month = p.month AND CAST(c.day AS INTEGER) = CAST(p.day AS INTEGER) + 1
WHERE c.s_no IS NOT NULL AND c.domain <> p.domain
"""

ATTRIBUTE_DRIFT_CROSS_MONTH_SQL = _DRIFT_SELECT + """
 AND make_date(CAST(c.year AS INTEGER), CAST(c.month AS INTEGER), CAST(c.day AS INTEGER))
   = make_date(CAST(p.year AS INTEGER), CAST(p.month AS INTEGER), CAST(p.day AS INTEGER))
     + INTERVAL 1 DAY
WHERE c.s_no IS NOT NULL AND c.domain <> p.domain
"""

ATTRIBUTE_DRIFT_NULL_SAFE_SQL = _DRIFT_SELECT + """
 AND c.year = p.year AND c.month = p.month AND CAST(c.day AS INTEGER) = CAST(p.day AS INTEGER) + 1
WHERE c.s_no IS NOT NULL AND c.domain IS DISTINCT FROM p.domain
"""


def attribute_drift(spark: SparkSession, root: str) -> DataFrame:
    """Members whose domain differs from the day before within the same month."""
    return snapshots.attribute_drift(_roster(spark, root))


def attribute_drift_cross_month(spark: SparkSession, root: str) -> DataFrame:
    """Members whose domain differs from the calendar day before, across months."""
    return snapshots.attribute_drift(_roster(spark, root), cross_month=True)


def attribute_drift_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Members whose domain differs from the day before, NULL counted as a value."""
    return snapshots.attribute_drift(_roster(spark, root), null_safe=True)


KEYWORD_JOIN_SQL = """
WITH l AS (SELECT names, domain, lower(skill_set) AS s FROM team_roster
           WHERE year = '2026' AND month = '06' AND s_no IS NOT NULL),
r AS (SELECT category, service_name, lower(service_name) AS n FROM service_catalog
      WHERE year = '2026' AND month = '06' AND service_name IS NOT NULL)
SELECT l.names AS team_member, l.domain, r.category AS service_category, r.service_name
FROM l JOIN r ON (contains(l.s, 'azure') AND contains(r.n, 'azure'))
              OR (contains(l.s, 'aws') AND contains(r.n, 'aws'))
              OR (contains(l.s, 'docker') AND contains(r.n, 'docker'))
"""


def keyword_join(spark: SparkSession, root: str) -> DataFrame:
    """Members paired with cloud services sharing a keyword in skills and name."""
    return matching.keyword_join(_roster(spark, root), _services(spark, root), YEAR, MONTH)


TOP_TOKENS_SQL = """
WITH t AS (
  SELECT names, trim(tok, ' ' || chr(9) || chr(13) || chr(10)) AS skill
  FROM team_roster,
       unnest(string_split(replace(replace(skill_set, '"', ''), ' | ', ','), ',')) AS u(tok)
  WHERE year = '2026' AND month = '06' AND s_no IS NOT NULL)
SELECT skill, count(DISTINCT names) AS team_members_with_skill FROM t
WHERE length(skill) >= 3 GROUP BY skill
ORDER BY team_members_with_skill DESC, skill LIMIT 20
"""


def top_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The 20 skills held by the most distinct member names in the month."""
    return matching.top_tokens(_roster(spark, root), YEAR, MONTH)


_COVERAGE_SQL = """
WITH s AS (SELECT category, service_name FROM service_catalog
           WHERE year = '2026' AND month = '06' AND service_name IS NOT NULL),
t AS (SELECT DISTINCT lower(skill_set) AS t FROM team_roster
      WHERE year = '2026' AND month = '06' AND s_no IS NOT NULL AND skill_set IS NOT NULL),
n AS (SELECT DISTINCT lower(service_name) AS n FROM s),
c AS (SELECT n FROM n WHERE EXISTS (SELECT 1 FROM t WHERE {test}))
SELECT s.category, s.service_name,
       CASE WHEN c.n IS NOT NULL THEN 'COVERED' ELSE 'GAP' END AS coverage_status
FROM s LEFT JOIN c ON lower(s.service_name) = c.n
"""

COVERAGE_GAPS_SQL = _COVERAGE_SQL.format(test="t.t LIKE '%' || n.n || '%'")
COVERAGE_GAPS_LITERAL_SQL = _COVERAGE_SQL.format(test="contains(t.t, n.n)")


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Catalog services covered by some member's skills (name read as a LIKE pattern)."""
    return matching.coverage_gaps(_services(spark, root), _roster(spark, root), YEAR, MONTH)


def coverage_gaps_literal(spark: SparkSession, root: str) -> DataFrame:
    """Catalog services whose name occurs literally in some member's skills."""
    return matching.coverage_gaps(_services(spark, root), _roster(spark, root), YEAR, MONTH,
                                  literal=True)


HEADCOUNT_BY_SOURCE_SQL = """
SELECT source, sheet, year, month, day, count(*) AS rows, count(s_no) AS keyed_rows,
       count(DISTINCT s_no) AS members
FROM team_roster GROUP BY source, sheet, year, month, day
"""


def headcount_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keyed rows and distinct serials per sheet and day."""
    return trends.headcount_by_source(_roster(spark, root))


LATEST_ROSTER_SQL = """
WITH l AS (SELECT source, sheet, max(year || '-' || month || '-' || day) AS d
           FROM team_roster GROUP BY source, sheet)
SELECT r.* FROM team_roster r JOIN l ON r.source = l.source AND r.sheet = l.sheet
 AND r.year || '-' || r.month || '-' || r.day = l.d
WHERE r.s_no IS NOT NULL
"""


def latest_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet's keyed rows on its latest delivered day."""
    return trends.latest_roster(_roster(spark, root))


SOURCE_DELIVERY_GAPS_SQL = """
WITH cal AS (SELECT DISTINCT year, month, day FROM team_roster),
del AS (SELECT DISTINCT source, sheet, year, month, day FROM team_roster),
span AS (SELECT source, sheet, min(year || month || day) AS lo, max(year || month || day) AS hi
         FROM del GROUP BY source, sheet)
SELECT s.source, s.sheet, c.year, c.month, c.day
FROM span s JOIN cal c ON c.year || c.month || c.day > s.lo AND c.year || c.month || c.day < s.hi
WHERE NOT EXISTS (SELECT 1 FROM del d WHERE d.source = s.source AND d.sheet = s.sheet
                  AND d.year = c.year AND d.month = c.month AND d.day = c.day)
"""


def source_delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot days a sheet missed between its first and last delivery."""
    return trends.source_delivery_gaps(_roster(spark, root))


MONTHLY_CHURN_SQL = """
WITH k AS (SELECT DISTINCT source, sheet, s_no, year, month, day FROM team_roster
           WHERE s_no IS NOT NULL),
b AS (SELECT year, month, min(day) AS first_day, max(day) AS last_day FROM k GROUP BY year, month),
m AS (SELECT b.year, b.month, b.first_day, b.last_day, k.source, k.sheet, k.s_no,
             bool_or(k.day = b.first_day) AS f, bool_or(k.day = b.last_day) AS l
      FROM k JOIN b ON k.year = b.year AND k.month = b.month
      WHERE k.day IN (b.first_day, b.last_day)
      GROUP BY ALL),
c AS (SELECT year, month, first_day, last_day, count(*) FILTER (WHERE f) AS start_members,
             count(*) FILTER (WHERE l) AS end_members,
             count(*) FILTER (WHERE l AND NOT f) AS joined,
             count(*) FILTER (WHERE f AND NOT l) AS departed
      FROM m GROUP BY ALL)
SELECT *, CAST(sign(departed) * ((abs(departed) * 20000 + start_members)
               // (2 * nullif(start_members, 0))) AS DOUBLE) / 100 AS churn_pct
FROM c
"""


def monthly_churn(spark: SparkSession, root: str) -> DataFrame:
    """Members joined and departed between each month's first and last snapshot."""
    return trends.monthly_churn(_roster(spark, root))


SCAN_SNAPSHOTS_SQL = """
SELECT * FROM team_roster WHERE year = '2026' AND month = '06'
"""


def scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The roster snapshots of the month, other partitions pruned."""
    return snapshots.scan_snapshots(_roster(spark, root), YEAR, MONTH)


TEAM_SKILL_MATRIX_SQL = """
WITH l AS (SELECT source, sheet, max(year || '-' || month || '-' || day) AS d
           FROM team_roster GROUP BY source, sheet),
r AS (SELECT r.* FROM team_roster r JOIN l ON r.source = l.source AND r.sheet = l.sheet
      AND r.year || '-' || r.month || '-' || r.day = l.d WHERE r.s_no IS NOT NULL),
t AS (SELECT source, sheet, s_no,
             lower(trim(tok, ' ' || chr(9) || chr(13) || chr(10))) AS token
      FROM r, unnest(regexp_split_to_array(replace(skill_set, '"', ''), '[,|;]')) AS u(tok))
SELECT source, sheet, token, count(DISTINCT s_no) AS members FROM t WHERE token <> ''
GROUP BY source, sheet, token
"""


def team_skill_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Members of each sheet holding each skill on the sheet's latest day."""
    return matching.team_skill_matrix(_roster(spark, root))


def approx_top_skills(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent skill tokens over all keyed rows."""
    return matching.approx_top_skills(_roster(spark, root))


SHEET_FRESHNESS_SQL = """
WITH cal AS (SELECT DISTINCT year, month, day FROM team_roster),
ix AS (SELECT *, row_number() OVER (ORDER BY year, month, day) AS i,
              make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS d
       FROM cal),
n AS (SELECT max(i) AS n, max(d) AS lake FROM ix),
del AS (SELECT DISTINCT source, sheet, year, month, day FROM team_roster),
s AS (SELECT del.source, del.sheet, max(ix.i) AS i, count(*) AS deliveries
      FROM del JOIN ix ON del.year = ix.year AND del.month = ix.month AND del.day = ix.day
      GROUP BY del.source, del.sheet)
SELECT s.source, s.sheet, ix.d AS last_delivered, s.deliveries,
       CAST(n.n - s.i AS INTEGER) AS snapshots_missed,
       CAST(date_diff('day', ix.d, n.lake) AS INTEGER) AS days_since,
       CASE WHEN n.n - s.i <= 0 THEN 'CURRENT' WHEN n.n - s.i <= 2 THEN 'LATE' ELSE 'STALE' END
           AS status
FROM s JOIN ix ON s.i = ix.i, n
"""


def sheet_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Which team sheets are current, late or stale against the lake's snapshot days."""
    return trends.sheet_freshness(_roster(spark, root))


EXPLAIN_COUNT_CHANGES_SQL = """
WITH k AS (SELECT *, concat_ws('-', year, month, day) AS d FROM team_roster WHERE s_no IS NOT NULL),
days AS (SELECT *, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT year, month, day, d FROM k)),
m AS (SELECT source, sheet, s_no, d, count(*) AS n FROM k GROUP BY ALL),
s AS (SELECT source, sheet, d, sum(n) AS n, count(*) AS members FROM m GROUP BY ALL),
stay AS (SELECT a.source, a.sheet, a.d, count(*) AS n
         FROM m a JOIN days ON a.d = days.d JOIN m b ON b.d = days.p AND a.source = b.source AND a.sheet = b.sheet AND a.s_no = b.s_no
         GROUP BY ALL),
x AS (SELECT year, month, day, coalesce(a.n, 0) AS now, coalesce(b.n, 0) AS before, coalesce(a.members, 0) AS members,
             coalesce(b.members, 0) AS earlier, coalesce(stay.n, 0) AS stayed
      FROM days CROSS JOIN (SELECT DISTINCT source, sheet FROM k) g
      LEFT JOIN s a ON a.source = g.source AND a.sheet = g.sheet AND a.d = days.d
      LEFT JOIN s b ON b.source = g.source AND b.sheet = g.sheet AND b.d = days.p
      LEFT JOIN stay ON stay.source = g.source AND stay.sheet = g.sheet AND stay.d = days.d
      WHERE days.p IS NOT NULL)
SELECT year, month, day, CAST(sum(now - before) AS BIGINT) AS change,
       CAST(sum(CASE WHEN now = 0 THEN -before ELSE 0 END) AS BIGINT) AS sheets_missing,
       CAST(sum(CASE WHEN before = 0 THEN now ELSE 0 END) AS BIGINT) AS sheets_added,
       CAST(sum(CASE WHEN now > 0 AND before > 0 THEN members - stayed ELSE 0 END) AS BIGINT) AS members_joined,
       CAST(sum(CASE WHEN now > 0 AND before > 0 THEN stayed - earlier ELSE 0 END) AS BIGINT) AS members_left,
       CAST(sum(CASE WHEN now > 0 AND before > 0 THEN (now - members) - (before - earlier) ELSE 0 END) AS BIGINT) AS repeats
FROM x GROUP BY year, month, day
"""


def explain_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """Why each day's roster is larger or smaller than the previous one."""
    return trends.explain_count_changes(read_table(spark, root, "team_roster"))
