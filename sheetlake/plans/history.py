"""Member history reports: presence spells, type-2 versions, current state and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetlake.operators import history
from sheetlake.session import run_dir
from sheetlake.sources.statestore import merge_history_days, merge_snapshot_days
from sheetlake.tables import read_table

_DATE = "make_date(CAST({p}year AS INTEGER), CAST({p}month AS INTEGER), CAST({p}day AS INTEGER))"

_STATES = f"""
days AS (SELECT DISTINCT source, sheet, year, month, day FROM team_roster),
kd AS (SELECT *, row_number() OVER (PARTITION BY source, sheet ORDER BY year, month, day) AS k,
              {_DATE.format(p='')} AS d FROM days),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source, sheet, s_no, year, month, day
             ORDER BY names NULLS FIRST, skill_set NULLS FIRST, domain NULLS FIRST,
                      doj NULLS FIRST) AS rn
           FROM team_roster WHERE s_no IS NOT NULL),
st AS (SELECT r.source, r.sheet, r.s_no, r.names, r.skill_set, r.domain, r.doj, kd.k, kd.d
       FROM ranked r JOIN kd ON r.source = kd.source AND r.sheet = kd.sheet AND r.year = kd.year
        AND r.month = kd.month AND r.day = kd.day WHERE r.rn = 1)
"""

MEMBERSHIP_SPELLS_SQL = f"""
WITH {_STATES},
g AS (SELECT *, k - row_number() OVER (PARTITION BY source, sheet, s_no ORDER BY k) AS grp FROM st)
SELECT source, sheet, s_no, min(d) AS start_date, max(d) AS end_date,
       CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY source, sheet, s_no, grp
"""


def membership_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each member's unbroken spells of presence across its sheet's delivered days."""
    return history.membership_spells(read_table(spark, root, "team_roster"))


MEMBER_HISTORY_SCD2_SQL = f"""
WITH {_STATES},
l AS (SELECT *, lag(k) OVER w AS pk, lag(names) OVER w AS pn, lag(skill_set) OVER w AS ps,
             lag(domain) OVER w AS pdm, lag(doj) OVER w AS pj
      FROM st WINDOW w AS (PARTITION BY source, sheet, s_no ORDER BY k)),
m AS (SELECT *, CASE WHEN pk IS NULL OR pk <> k - 1 OR names IS DISTINCT FROM pn
                      OR skill_set IS DISTINCT FROM ps OR domain IS DISTINCT FROM pdm
                      OR doj IS DISTINCT FROM pj THEN 1 ELSE 0 END AS s FROM l),
r AS (SELECT *, sum(s) OVER (PARTITION BY source, sheet, s_no ORDER BY k
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m),
v AS (SELECT source, sheet, s_no, run, any_value(names) AS names,
             any_value(skill_set) AS skill_set, any_value(domain) AS domain, any_value(doj) AS doj,
             min(d) AS valid_from, max(k) AS last_k FROM r GROUP BY source, sheet, s_no, run)
SELECT v.source, v.sheet, v.s_no, v.names, v.skill_set, v.domain, v.doj, v.valid_from,
       kd.d AS valid_to, kd.d IS NULL AS is_current
FROM v LEFT JOIN kd ON kd.source = v.source AND kd.sheet = v.sheet AND kd.k = v.last_k + 1
"""


def member_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """A type-2 history of each member's attributes with validity dates.

    Versions are appended and closed day by day in date order into a stored,
    resumable history table; merged days are never merged again.
    """
    return merge_history_days(read_table(spark, root, "team_roster"),
                              run_dir(spark, "member_history_scd2"))


MEMBER_CURRENT_STATE_SQL = f"""
WITH {_STATES},
last AS (SELECT *, row_number() OVER (PARTITION BY source, sheet, s_no ORDER BY d DESC) AS rl,
                min(d) OVER (PARTITION BY source, sheet, s_no) AS first_seen FROM st),
sl AS (SELECT source, sheet, max(d) AS ld FROM kd GROUP BY source, sheet)
SELECT l.source, l.sheet, l.s_no, l.names, l.skill_set, l.domain, l.doj, l.first_seen,
       l.d AS last_seen, l.d = sl.ld AS active
FROM last l JOIN sl ON l.source = sl.source AND l.sheet = sl.sheet WHERE l.rl = 1
"""


def member_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per member, merged day by day into a stored, resumable state table."""
    return merge_snapshot_days(read_table(spark, root, "team_roster"),
                               run_dir(spark, "member_current_state"))


_TOKENS = ("list_distinct(list_filter(list_transform(regexp_split_to_array("
           "replace({c}, '\"', ''), '[,|;]'), lambda t: lower(trim(t, ' ' || chr(9) || chr(13) "
           "|| chr(10)))), lambda t: t <> ''))")

SKILL_CHANGES_SQL = f"""
WITH {_STATES},
l AS (SELECT source, sheet, s_no, d AS change_date, skill_set AS new_skill_set,
             lag(d) OVER w AS pd, lag(skill_set) OVER w AS old_skill_set
      FROM st WINDOW w AS (PARTITION BY source, sheet, s_no ORDER BY d)),
c AS (SELECT *, coalesce({_TOKENS.format(c='new_skill_set')}, []) AS nt,
             coalesce({_TOKENS.format(c='old_skill_set')}, []) AS ot
      FROM l WHERE pd IS NOT NULL AND new_skill_set IS DISTINCT FROM old_skill_set)
SELECT source, sheet, s_no, change_date, old_skill_set, new_skill_set,
       list_sort(list_filter(nt, lambda x: NOT list_contains(ot, x))) AS added,
       list_sort(list_filter(ot, lambda x: NOT list_contains(nt, x))) AS removed
FROM c
"""


def skill_changes(spark: SparkSession, root: str) -> DataFrame:
    """Members whose skills changed since their previous present day."""
    return history.skill_changes(read_table(spark, root, "team_roster"))


PARSE_JOIN_DATES_SQL = r"""
WITH d AS (SELECT DISTINCT doj, trim(doj, ' ' || chr(9) || chr(13) || chr(10)) AS t
           FROM team_roster WHERE doj IS NOT NULL)
SELECT doj, CASE
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE)
  WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE)
  WHEN regexp_full_match(t, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(t, '%d-%b-%Y') AS DATE)
  END AS join_date
FROM d
"""


def parse_join_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct joining-date text with the calendar date it denotes."""
    return history.parse_join_dates(read_table(spark, root, "team_roster"))


SERVICE_CHANGES_SQL = """
WITH days AS (SELECT DISTINCT year, month, day FROM service_catalog),
ix AS (SELECT *, row_number() OVER (ORDER BY year, month, day) AS i FROM days),
s AS (SELECT DISTINCT ix.i, category, service_name FROM service_catalog c
      JOIN ix ON c.year = ix.year AND c.month = ix.month AND c.day = ix.day),
now AS (SELECT i, category, service_name FROM s),
prev AS (SELECT i + 1 AS i, category, service_name FROM s),
a AS (SELECT i, category, service_name, 'ADDED' AS change FROM (SELECT * FROM now EXCEPT SELECT * FROM prev)),
r AS (SELECT i, category, service_name, 'REMOVED' AS change FROM (SELECT * FROM prev EXCEPT SELECT * FROM now))
SELECT ix.year, ix.month, ix.day, u.category, u.service_name, u.change
FROM (SELECT * FROM a UNION ALL SELECT * FROM r) u JOIN ix ON u.i = ix.i WHERE u.i > 1
"""


def service_changes(spark: SparkSession, root: str) -> DataFrame:
    """Services added to or removed from the catalog between consecutive upload days."""
    return history.service_changes(read_table(spark, root, "service_catalog"))


SKILLS_LOST_WITH_LEAVERS_SQL = """
WITH r AS (SELECT source, sheet, s_no, skill_set, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d
           FROM team_roster),
days AS (SELECT source, sheet, d, lag(d) OVER (PARTITION BY source, sheet ORDER BY d) AS p
         FROM (SELECT DISTINCT source, sheet, d FROM r)),
h AS (SELECT DISTINCT source, sheet, s_no, d, token FROM (
        SELECT source, sheet, s_no, d, lower(trim(t, ' ' || chr(9) || chr(13) || chr(10))) AS token
        FROM r, unnest(regexp_split_to_array(replace(skill_set, '"', ''), '[,|;]')) AS u(t) WHERE s_no IS NOT NULL)
      WHERE token <> ''),
gone AS (SELECT h.source, h.sheet, h.token, days.d AS lost_on, count(*) AS leavers
         FROM h JOIN days ON h.source = days.source AND h.sheet = days.sheet AND h.d = days.p
         WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.source = h.source AND r.sheet = h.sheet AND r.s_no = h.s_no AND r.d = days.d)
         GROUP BY ALL)
SELECT source, sheet, token, lost_on, leavers,
       (SELECT min(h.d) FROM h WHERE h.source = g.source AND h.sheet = g.sheet AND h.token = g.token AND h.d > g.lost_on) AS regained_on
FROM gone g
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.source = g.source AND h.sheet = g.sheet AND h.token = g.token AND h.d = g.lost_on)
"""


def skills_lost_with_leavers(spark: SparkSession, root: str) -> DataFrame:
    """The skills that each team lost with people who left, and when it had them again."""
    return history.skills_lost_with_leavers(read_table(spark, root, "team_roster"))
