"""Reference SQL (DuckDB dialect) stating what each query returns.

These statements are an independent, row-at-a-time description of the
queries over the landed tables (``confirmed_feed``, ``deaths_feed``,
``country_aliases``, ``report_updates``, registered as views).  The tests run
them in DuckDB and compare the results with the Spark jobs.  They share
common table expressions, composed below, but each entry is one complete
statement.

Three details keep DuckDB's answers exact: ``arg_max_null`` keeps a NULL
winning value (plain ``arg_max`` skips it), sums come back as HUGEINT and are
cast to BIGINT, and the fatality rate is computed in integers as
``(200000 * deaths + confirmed) // (2 * confirmed) / 1000`` (half-up to three
decimals for non-negative counts), because DuckDB divides in floating point.
"""

from __future__ import annotations

# Missing-cell tokens and the parse of a count cell.
_MISSING = "('', 'NA', 'NaN')"


def _count(cell: str) -> str:
    return (
        f"CASE WHEN {cell} IS NULL OR {cell} IN {_MISSING} THEN NULL "
        f"ELSE TRY_CAST(regexp_replace({cell}, '\\.0$', '') AS BIGINT) END"
    )


def _coord(cell: str) -> str:
    return f"CASE WHEN {cell} IS NULL OR {cell} IN {_MISSING} THEN NULL ELSE TRY_CAST({cell} AS DOUBLE) END"


def _header_date(header: str) -> str:
    parts = f"string_split({header}, '_')"
    yy = f"CAST({parts}[4] AS INTEGER)"
    return (
        f"make_date(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END, "
        f"CAST({parts}[2] AS INTEGER), CAST({parts}[3] AS INTEGER))"
    )


def _unpivot(feed_table: str) -> str:
    return f"{feed_table} UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_')))"


def _long_feed(feed_table: str) -> str:
    """Cleaned long values of one feed: location, date, cumulative."""
    return f"""
    SELECT COALESCE(f.province_state, 'Unspecified') AS province_state,
           COALESCE(a.canonical, f.country_region) AS country_region,
           {_coord('f.lat')} AS latitude,
           {_coord('f.lon')} AS longitude,
           {_header_date('f.header')} AS date,
           {_count('f.cell')} AS cumulative
    FROM {_unpivot(feed_table)} f
    LEFT JOIN country_aliases a ON a.alias = f.country_region"""


_MERGED = """
    SELECT COALESCE(c.province_state, d.province_state) AS province_state,
           COALESCE(c.country_region, d.country_region) AS country_region,
           COALESCE(c.latitude, d.latitude) AS latitude,
           COALESCE(c.longitude, d.longitude) AS longitude,
           COALESCE(c.date, d.date) AS date,
           c.cumulative AS cumulative_confirmed,
           d.cumulative AS cumulative_deaths
    FROM c_long c FULL OUTER JOIN d_long d
      ON c.province_state = d.province_state
     AND c.country_region = d.country_region
     AND c.latitude IS NOT DISTINCT FROM d.latitude
     AND c.longitude IS NOT DISTINCT FROM d.longitude
     AND c.date = d.date"""

_SERIES_ORDER = (
    "PARTITION BY country_region, province_state ORDER BY date, latitude NULLS FIRST, "
    "longitude NULLS FIRST, cumulative_confirmed NULLS FIRST, cumulative_deaths NULLS FIRST"
)

_CLEAN = f"""
    SELECT province_state, country_region, latitude, longitude, date,
           cumulative_confirmed, cumulative_deaths, new_confirmed, new_deaths,
           COALESCE(new_confirmed < 0, false) OR COALESCE(new_deaths < 0, false) AS is_data_correction
    FROM (
      SELECT *,
             COALESCE(cumulative_confirmed - lag(cumulative_confirmed) OVER w, cumulative_confirmed) AS new_confirmed,
             COALESCE(cumulative_deaths - lag(cumulative_deaths) OVER w, cumulative_deaths) AS new_deaths
      FROM merged
      WINDOW w AS ({_SERIES_ORDER})
    )"""

_STAGING = """
    SELECT date AS report_date, country_region, province_state, latitude, longitude,
           COALESCE(cumulative_confirmed, 0) AS cumulative_confirmed,
           COALESCE(cumulative_deaths, 0) AS cumulative_deaths,
           COALESCE(new_confirmed, 0) AS new_confirmed,
           COALESCE(new_deaths, 0) AS new_deaths,
           is_data_correction
    FROM clean_table"""

_COUNTRY = """
    SELECT report_date, country_region, cumulative_confirmed, cumulative_deaths, new_confirmed, new_deaths,
           had_data_correction,
           CASE WHEN cumulative_confirmed > 0
                THEN ((200000 * CAST(cumulative_deaths AS HUGEINT) + cumulative_confirmed)
                      // (2 * CAST(cumulative_confirmed AS HUGEINT))) / 1000.0 END AS case_fatality_rate_pct,
           AVG(new_confirmed) OVER (PARTITION BY country_region ORDER BY report_date
                                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS new_confirmed_7day_avg
    FROM (
      SELECT report_date, country_region,
             CAST(SUM(cumulative_confirmed) AS BIGINT) AS cumulative_confirmed,
             CAST(SUM(cumulative_deaths) AS BIGINT) AS cumulative_deaths,
             CAST(SUM(new_confirmed) AS BIGINT) AS new_confirmed,
             CAST(SUM(new_deaths) AS BIGINT) AS new_deaths,
             bool_or(is_data_correction) AS had_data_correction
      FROM staging_daily GROUP BY report_date, country_region
    )"""

_GLOBAL = """
    SELECT report_date,
           CAST(SUM(cumulative_confirmed) AS BIGINT) AS global_cumulative_confirmed,
           CAST(SUM(cumulative_deaths) AS BIGINT) AS global_cumulative_deaths,
           CAST(SUM(new_confirmed) AS BIGINT) AS global_new_confirmed,
           CAST(SUM(new_deaths) AS BIGINT) AS global_new_deaths,
           COUNT(DISTINCT country_region) AS countries_reporting
    FROM country_daily GROUP BY report_date"""

# Valid, de-duplicated restatement messages with their cleaned key.
_MESSAGES = """
    SELECT DISTINCT ON (u.update_id) u.update_id, u.published_at, u.feed,
           COALESCE(u.province_state, 'Unspecified') AS province_state,
           COALESCE(a.canonical, u.country_region) AS country_region,
           u.latitude, u.longitude, u.report_date, u.cumulative
    FROM report_updates u LEFT JOIN country_aliases a ON a.alias = u.country_region
    WHERE u.feed IN ('confirmed', 'deaths') AND u.country_region IS NOT NULL
      AND (u.latitude IS NULL OR u.latitude BETWEEN -90 AND 90)
      AND (u.longitude IS NULL OR u.longitude BETWEEN -180 AND 180)
      AND (u.cumulative IS NULL OR u.cumulative >= 0)"""

_KEY = "feed, province_state, country_region, latitude, longitude, report_date"

_WINNERS = f"""
    SELECT {_KEY},
           arg_max_null(cumulative, (published_at, update_id)) AS cumulative,
           max(published_at) AS published_at,
           arg_max(update_id, (published_at, update_id)) AS update_id,
           COUNT(*) AS revisions
    FROM messages GROUP BY {_KEY}"""


def _overlay(long_name: str, feed: str) -> str:
    return f"""
    SELECT l.province_state, l.country_region, l.latitude, l.longitude, l.date,
           CASE WHEN w.feed IS NOT NULL THEN w.cumulative ELSE l.cumulative END AS cumulative
    FROM {long_name} l LEFT JOIN winners w
      ON w.feed = '{feed}' AND w.province_state = l.province_state AND w.country_region = l.country_region
     AND w.latitude IS NOT DISTINCT FROM l.latitude AND w.longitude IS NOT DISTINCT FROM l.longitude
     AND w.report_date = l.date
    UNION ALL
    SELECT w.province_state, w.country_region, w.latitude, w.longitude, w.report_date, w.cumulative
    FROM winners w
    WHERE w.feed = '{feed}' AND NOT EXISTS (
      SELECT 1 FROM {long_name} l
      WHERE w.province_state = l.province_state AND w.country_region = l.country_region
        AND w.latitude IS NOT DISTINCT FROM l.latitude AND w.longitude IS NOT DISTINCT FROM l.longitude
        AND w.report_date = l.date)"""


_CTES = {
    "c_long": _long_feed("confirmed_feed"),
    "d_long": _long_feed("deaths_feed"),
    "merged": _MERGED,
    "clean_table": _CLEAN,
    "staging_daily": _STAGING,
    "country_daily": _COUNTRY,
    "global_daily": _GLOBAL,
    "messages": _MESSAGES,
    "winners": _WINNERS,
}

_DEPENDS = {
    "merged": ["c_long", "d_long"],
    "clean_table": ["merged"],
    "staging_daily": ["clean_table"],
    "country_daily": ["staging_daily"],
    "global_daily": ["country_daily"],
    "winners": ["messages"],
}


def _closure(names: list[str]) -> list[str]:
    ordered: list[str] = []

    def visit(name: str) -> None:
        for dep in _DEPENDS.get(name, []):
            visit(dep)
        if name not in ordered:
            ordered.append(name)

    for n in names:
        visit(n)
    return ordered


def with_ctes(uses: list[str], body: str, extra: dict[str, str] | None = None) -> str:
    """A complete statement: the needed shared CTEs, extra CTEs, then ``body``."""
    parts = [f"{name} AS ({_CTES[name]})" for name in _closure(uses)]
    parts += [f"{name} AS ({sql})" for name, sql in (extra or {}).items()]
    return "WITH " + ",\n".join(parts) + "\n" + body


# Statements per query --------------------------------------------------------

UNPIVOT_WIDE_SQL = f"""
SELECT 'confirmed' AS feed, province_state, country_region, {_coord('lat')} AS latitude, {_coord('lon')} AS longitude,
       {_header_date('header')} AS date, {_count('cell')} AS cumulative
FROM {_unpivot('confirmed_feed')}
UNION ALL
SELECT 'deaths', province_state, country_region, {_coord('lat')}, {_coord('lon')},
       {_header_date('header')}, {_count('cell')}
FROM {_unpivot('deaths_feed')}"""

CLEAN_LOCATIONS_SQL = """
SELECT feed, COALESCE(province_state, 'Unspecified') AS province_state,
       COALESCE(a.canonical, f.country_region) AS country_region,
       {lat} AS latitude, {lon} AS longitude
FROM (SELECT 'confirmed' AS feed, province_state, country_region, lat, lon FROM confirmed_feed
      UNION ALL SELECT 'deaths', province_state, country_region, lat, lon FROM deaths_feed) f
LEFT JOIN country_aliases a ON a.alias = f.country_region""".format(lat=_coord("lat"), lon=_coord("lon"))

CANONICAL_NAMES_SQL = """
SELECT raw, COALESCE(a.canonical, raw) AS country_region, a.alias IS NOT NULL AS is_alias
FROM (SELECT country_region AS raw FROM confirmed_feed UNION SELECT country_region FROM deaths_feed) r
LEFT JOIN country_aliases a ON a.alias = r.raw
WHERE raw IS NOT NULL"""

ALIAS_COLLISIONS_SQL = f"""
SELECT country_region, CAST(COUNT(*) AS INTEGER) AS spellings, list_sort(list(raw)) AS raw_values
FROM ({CANONICAL_NAMES_SQL}) GROUP BY country_region HAVING COUNT(*) >= 2"""

NAME_VARIANTS_SQL = """
SELECT lower(trim(regexp_replace(raw, '\\s+', ' ', 'g'))) AS normalized,
       CAST(COUNT(*) AS INTEGER) AS variants, list_sort(list(raw)) AS raw_values
FROM (SELECT country_region AS raw FROM confirmed_feed UNION SELECT country_region FROM deaths_feed)
WHERE raw IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 2"""

MERGED_MEASURES_SQL = with_ctes(["merged"], "SELECT * FROM merged")

CONFIRMED_DAILY_CHANGES_SQL = with_ctes(
    ["c_long"],
    """
SELECT province_state, country_region, latitude, longitude, date, cumulative, new,
       COALESCE(new < 0, false) AS correction
FROM (SELECT *, COALESCE(cumulative - lag(cumulative) OVER (PARTITION BY country_region, province_state
        ORDER BY date, latitude NULLS FIRST, longitude NULLS FIRST, cumulative NULLS FIRST), cumulative) AS new
      FROM c_long)""",
)

CLEAN_TABLE_SQL = with_ctes(["clean_table"], "SELECT * FROM clean_table")

CORRECTION_EVENTS_SQL = with_ctes(
    ["clean_table"],
    """
SELECT province_state, country_region, latitude, longitude, date, 'confirmed' AS measure,
       new_confirmed AS new_value, cumulative_confirmed AS cumulative
FROM clean_table WHERE new_confirmed < 0
UNION ALL
SELECT province_state, country_region, latitude, longitude, date, 'deaths', new_deaths, cumulative_deaths
FROM clean_table WHERE new_deaths < 0""",
)

STAGING_DAILY_SQL = with_ctes(["staging_daily"], "SELECT * FROM staging_daily")
COUNTRY_DAILY_SQL = with_ctes(["country_daily"], "SELECT * FROM country_daily")
GLOBAL_DAILY_SQL = with_ctes(["global_daily"], "SELECT * FROM global_daily ORDER BY report_date")

_RULES = [
    ("not_null:province_state", "province_state IS NULL"),
    ("not_null:country_region", "country_region IS NULL"),
    ("not_null:is_data_correction", "is_data_correction IS NULL"),
    ("not_null:date", "date IS NULL"),
    ("range:latitude", "latitude NOT BETWEEN -90 AND 90"),
    ("range:longitude", "longitude NOT BETWEEN -180 AND 180"),
    ("min:cumulative_confirmed", "cumulative_confirmed < 0"),
    ("min:cumulative_deaths", "cumulative_deaths < 0"),
    ("deaths_le_confirmed", "NOT COALESCE(cumulative_deaths <= cumulative_confirmed, false)"),
]

QUALITY_GATE_SQL = with_ctes(
    ["clean_table"],
    "SELECT rule, failures, CASE WHEN rule = 'deaths_le_confirmed' "
    "THEN rows_ > 0 AND (rows_ - failures) * 100 > rows_ * 99 ELSE failures = 0 END AS passed FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, CAST(COUNT(*) FILTER (WHERE COALESCE({cond}, false)) AS BIGINT) AS failures, "
        f"COUNT(*) AS rows_ FROM clean_table"
        for name, cond in _RULES
    )
    + ")",
)

GATE_FAILURE_ROWS_SQL = with_ctes(
    ["clean_table"],
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, province_state, country_region, latitude, longitude, date, "
        f"cumulative_confirmed, cumulative_deaths FROM clean_table WHERE COALESCE({cond}, false)"
        for name, cond in _RULES
    ),
)

MART_TESTS_SQL = with_ctes(
    ["global_daily"],
    """
SELECT 'staging_daily' AS model, 'report_date' AS column_name, 'not_null' AS test, COUNT(*) FILTER (WHERE report_date IS NULL) AS violations FROM staging_daily
UNION ALL SELECT 'staging_daily', 'country_region', 'not_null', COUNT(*) FILTER (WHERE country_region IS NULL) FROM staging_daily
UNION ALL SELECT 'staging_daily', 'cumulative_confirmed', 'not_null', COUNT(*) FILTER (WHERE cumulative_confirmed IS NULL) FROM staging_daily
UNION ALL SELECT 'staging_daily', 'cumulative_deaths', 'not_null', COUNT(*) FILTER (WHERE cumulative_deaths IS NULL) FROM staging_daily
UNION ALL SELECT 'country_daily', 'report_date', 'not_null', COUNT(*) FILTER (WHERE report_date IS NULL) FROM country_daily
UNION ALL SELECT 'country_daily', 'country_region', 'not_null', COUNT(*) FILTER (WHERE country_region IS NULL) FROM country_daily
UNION ALL SELECT 'country_daily', 'cumulative_confirmed', 'not_null', COUNT(*) FILTER (WHERE cumulative_confirmed IS NULL) FROM country_daily
UNION ALL SELECT 'global_daily', 'report_date', 'not_null', COUNT(*) FILTER (WHERE report_date IS NULL) FROM global_daily
UNION ALL SELECT 'global_daily', 'report_date', 'unique', (SELECT COUNT(*) FROM (SELECT report_date FROM global_daily
          WHERE report_date IS NOT NULL GROUP BY report_date HAVING COUNT(*) > 1))""",
)

FULL_REFRESH_COUNT_SQL = with_ctes(["clean_table"], "SELECT COUNT(*) AS row_count FROM clean_table")

REFRESH_COUNTS_SQL = with_ctes(
    ["global_daily"],
    """
SELECT 'raw_daily' AS table_name, COUNT(*) AS row_count FROM clean_table
UNION ALL SELECT 'staging_daily', COUNT(*) FROM staging_daily
UNION ALL SELECT 'country_daily', COUNT(*) FROM country_daily
UNION ALL SELECT 'global_daily', COUNT(*) FROM global_daily""",
)

ROWS_BY_MONTH_SQL = with_ctes(
    ["clean_table"], "SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, COUNT(*) AS rows FROM clean_table GROUP BY 1"
)

COUNTRY_RANGE_SQL = with_ctes(
    ["country_daily"], "SELECT * FROM country_daily WHERE report_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'"
)

WEEKLY_COUNTRY_SQL = with_ctes(
    ["country_daily"],
    """
SELECT country_region, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
       CAST(SUM(new_confirmed) AS BIGINT) AS new_confirmed, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths,
       arg_max(cumulative_confirmed, report_date) AS cumulative_confirmed,
       arg_max(cumulative_deaths, report_date) AS cumulative_deaths,
       CAST(COUNT(*) AS INTEGER) AS days, bool_or(had_data_correction) AS had_data_correction
FROM country_daily GROUP BY 1, 2""",
)

MONTHLY_GLOBAL_SQL = with_ctes(
    ["global_daily"],
    """
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       CAST(SUM(global_new_confirmed) AS BIGINT) AS new_confirmed, CAST(SUM(global_new_deaths) AS BIGINT) AS new_deaths,
       arg_max(global_cumulative_confirmed, report_date) AS cumulative_confirmed,
       arg_max(global_cumulative_deaths, report_date) AS cumulative_deaths,
       MAX(countries_reporting) AS max_countries_reporting
FROM global_daily GROUP BY 1""",
)

PEAK_DAY_SQL = with_ctes(
    ["country_daily"],
    """
SELECT country_region, report_date AS peak_date, new_confirmed_7day_avg AS peak_avg
FROM (SELECT *, row_number() OVER (PARTITION BY country_region ORDER BY new_confirmed_7day_avg DESC, report_date) AS rn
      FROM country_daily) WHERE rn = 1""",
)

TOP_COUNTRIES_SQL = with_ctes(
    ["country_daily"],
    """
SELECT report_date, CAST(rn AS INTEGER) AS rank, country_region, new_confirmed
FROM (SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY new_confirmed DESC, country_region) AS rn
      FROM country_daily) WHERE rn <= 10""",
)

PROVINCE_SHARE_SQL = with_ctes(
    ["staging_daily"],
    """
SELECT country_region, province_state, report_date, confirmed,
       CASE WHEN SUM(confirmed) OVER (PARTITION BY country_region) <> 0
            THEN confirmed / SUM(confirmed) OVER (PARTITION BY country_region) END AS share
FROM (SELECT s.country_region, s.province_state, s.report_date, CAST(SUM(s.cumulative_confirmed) AS BIGINT) AS confirmed
      FROM staging_daily s
      JOIN (SELECT country_region, MAX(report_date) AS last_day FROM staging_daily GROUP BY 1) l
        ON l.country_region = s.country_region AND l.last_day = s.report_date
      GROUP BY 1, 2, 3)""",
)

CORRECTION_RATE_SQL = with_ctes(
    ["country_daily"],
    """
SELECT country_region, COUNT(*) AS days, COUNT(*) FILTER (WHERE had_data_correction) AS flagged_days,
       COUNT(*) FILTER (WHERE had_data_correction) / COUNT(*) AS flagged_share
FROM country_daily GROUP BY 1""",
)

SERIES_RECONCILIATION_SQL = with_ctes(
    ["clean_table"],
    """
SELECT country_region, province_state, rows, null_counts, sum_new_confirmed, sum_new_deaths,
       last_confirmed, last_deaths,
       COALESCE(sum_new_confirmed = last_confirmed AND sum_new_deaths = last_deaths, false) AS reconciled
FROM (
  SELECT country_region, province_state, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE cumulative_confirmed IS NULL OR cumulative_deaths IS NULL) AS null_counts,
         CAST(SUM(new_confirmed) AS BIGINT) AS sum_new_confirmed, CAST(SUM(new_deaths) AS BIGINT) AS sum_new_deaths,
         (array_agg(cumulative_confirmed ORDER BY date DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
                    cumulative_confirmed DESC NULLS LAST, cumulative_deaths DESC NULLS LAST))[1] AS last_confirmed,
         (array_agg(cumulative_deaths ORDER BY date DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
                    cumulative_confirmed DESC NULLS LAST, cumulative_deaths DESC NULLS LAST))[1] AS last_deaths
  FROM clean_table GROUP BY 1, 2)""",
)

GLOBAL_CONSISTENCY_SQL = with_ctes(
    ["global_daily"],
    """
SELECT l.date, l.location_confirmed, l.location_deaths,
       g.global_cumulative_confirmed AS global_confirmed, g.global_cumulative_deaths AS global_deaths,
       COALESCE(l.location_confirmed = g.global_cumulative_confirmed AND l.location_deaths = g.global_cumulative_deaths, false) AS consistent
FROM (SELECT date, CAST(SUM(COALESCE(cumulative_confirmed, 0)) AS BIGINT) AS location_confirmed,
             CAST(SUM(COALESCE(cumulative_deaths, 0)) AS BIGINT) AS location_deaths
      FROM clean_table GROUP BY date) l
LEFT JOIN global_daily g ON g.report_date = l.date""",
)

LOCATION_COVERAGE_SQL = f"""
SELECT province_state, country_region, latitude, longitude,
       COUNT(*) FILTER (WHERE feed = 'confirmed') AS confirmed_rows,
       COUNT(*) FILTER (WHERE feed = 'deaths') AS deaths_rows,
       CASE WHEN COUNT(*) FILTER (WHERE feed = 'confirmed') > 0 AND COUNT(*) FILTER (WHERE feed = 'deaths') > 0 THEN 'both'
            WHEN COUNT(*) FILTER (WHERE feed = 'confirmed') > 0 THEN 'confirmed_only' ELSE 'deaths_only' END AS status
FROM ({CLEAN_LOCATIONS_SQL}) GROUP BY province_state, country_region, latitude, longitude"""


def _duplicates(feed_table: str, feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, COALESCE(f.province_state, 'Unspecified') AS province_state,
       COALESCE(a.canonical, f.country_region) AS country_region,
       {_coord('f.lat')} AS latitude, {_coord('f.lon')} AS longitude,
       COUNT(*) AS rows, COUNT(DISTINCT f) = 1 AS identical
FROM {feed_table} f LEFT JOIN country_aliases a ON a.alias = f.country_region
GROUP BY 2, 3, 4, 5 HAVING COUNT(*) > 1"""


DUPLICATE_LOCATIONS_SQL = _duplicates("confirmed_feed", "confirmed") + "\nUNION ALL" + _duplicates("deaths_feed", "deaths")


def _late(feed_table: str, feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, province_state, country_region, lat AS lat_text, lon AS long_text,
       CAST(COUNT(*) FILTER (WHERE d > COALESCE(last_present, DATE '0001-01-01')) AS INTEGER) AS trailing_missing_days
FROM (SELECT rid, province_state, country_region, lat, lon, {_header_date('header')} AS d,
             MAX(CASE WHEN NOT (cell IS NULL OR cell IN {_MISSING}) THEN {_header_date('header')} END)
               OVER (PARTITION BY rid) AS last_present
      FROM (SELECT row_number() OVER () AS rid, * FROM {feed_table}) UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_'))))
GROUP BY rid, province_state, country_region, lat, lon
HAVING COUNT(*) FILTER (WHERE d > COALESCE(last_present, DATE '0001-01-01')) > 0"""


LATE_REPORTING_SQL = _late("confirmed_feed", "confirmed") + "\nUNION ALL" + _late("deaths_feed", "deaths")

LATEST_KPIS_SQL = with_ctes(
    ["global_daily"],
    """
SELECT report_date, format('{:,}', global_cumulative_confirmed) AS confirmed_text,
       format('{:,}', global_cumulative_deaths) AS deaths_text, countries_reporting
FROM global_daily ORDER BY report_date DESC LIMIT 1""",
)

GLOBAL_TREND_SQL = with_ctes(["global_daily"], "SELECT report_date, global_new_confirmed FROM global_daily ORDER BY report_date")

COUNTRY_LIST_SQL = with_ctes(["country_daily"], "SELECT DISTINCT country_region FROM country_daily ORDER BY 1")

_SELECTION = """
    SELECT position, country_region FROM (
      SELECT * FROM (VALUES (1, 'United States'), (2, 'United Kingdom'), (3, 'France')) v(position, country_region)
      WHERE EXISTS (SELECT 1 FROM country_daily WHERE country_region = 'United States')
      UNION ALL
      SELECT CAST(row_number() OVER (ORDER BY country_region) AS INTEGER), country_region
      FROM (SELECT DISTINCT country_region FROM country_daily) c
      WHERE NOT EXISTS (SELECT 1 FROM country_daily WHERE country_region = 'United States')
    ) WHERE position <= 3"""

DEFAULT_COUNTRIES_SQL = with_ctes(["country_daily"], "SELECT * FROM selection", {"selection": _SELECTION})

COMPARE_COUNTRIES_SQL = with_ctes(
    ["country_daily"],
    "SELECT report_date, country_region, new_confirmed_7day_avg FROM country_daily "
    "WHERE country_region IN (SELECT country_region FROM selection)",
    {"selection": _SELECTION},
)

LATEST_RATE_SQL = with_ctes(
    ["country_daily"],
    """
SELECT country_region, arg_max(report_date, report_date) AS report_date,
       arg_max(case_fatality_rate_pct, report_date) AS case_fatality_rate_pct
FROM country_daily WHERE country_region IN (SELECT country_region FROM selection) GROUP BY 1""",
    {"selection": _SELECTION},
)

LATEST_COUNTRY_ROWS_SQL = with_ctes(
    ["country_daily"],
    """
SELECT report_date, country_region, cumulative_confirmed, cumulative_deaths, new_confirmed, new_deaths,
       had_data_correction, case_fatality_rate_pct, new_confirmed_7day_avg
FROM (SELECT *, row_number() OVER (PARTITION BY country_region ORDER BY report_date DESC) AS rn FROM country_daily)
WHERE rn = 1""",
)

_FIRST = """
    SELECT CAST(row_number() OVER (ORDER BY report_date, country_region) AS INTEGER) AS rank, report_date, country_region
    FROM country_daily WHERE had_data_correction ORDER BY report_date, country_region LIMIT 20"""

FIRST_CORRECTIONS_SQL = with_ctes(["country_daily"], _FIRST)

FLAGGED_COUNTRIES_SQL = with_ctes(
    ["country_daily"], "SELECT COUNT(DISTINCT country_region) AS countries FROM country_daily WHERE had_data_correction"
)

CORRECTION_SUMMARY_SQL = with_ctes(
    ["country_daily"],
    "SELECT f.*, (SELECT COUNT(DISTINCT country_region) FROM country_daily WHERE had_data_correction) AS countries_flagged "
    "FROM first20 f",
    {"first20": _FIRST},
)

LATEST_UPDATE_VALUES_SQL = with_ctes(["winners"], "SELECT * FROM winners")

AS_OF_SNAPSHOT_SQL = with_ctes(
    ["messages"],
    _WINNERS.replace("FROM messages", "FROM messages WHERE published_at <= TIMESTAMPTZ '2023-04-01 00:00:00+00'"),
)

QUARANTINE_SQL = """
SELECT DISTINCT update_id,
       CASE WHEN feed IS NULL OR feed NOT IN ('confirmed', 'deaths') THEN 'bad_feed'
            WHEN country_region IS NULL THEN 'null_country'
            WHEN COALESCE(latitude NOT BETWEEN -90 AND 90, false) OR COALESCE(longitude NOT BETWEEN -180 AND 180, false)
              THEN 'bad_coordinates'
            WHEN COALESCE(cumulative < 0, false) THEN 'negative_count' END AS reason
FROM report_updates
WHERE feed IS NULL OR feed NOT IN ('confirmed', 'deaths') OR country_region IS NULL
   OR COALESCE(latitude NOT BETWEEN -90 AND 90, false) OR COALESCE(longitude NOT BETWEEN -180 AND 180, false)
   OR COALESCE(cumulative < 0, false)"""

REVISION_HISTORY_SQL = with_ctes(
    ["messages"],
    f"""
SELECT {_KEY}, COUNT(*) AS revisions,
       arg_min_null(cumulative, (published_at, update_id)) AS first_value,
       arg_max_null(cumulative, (published_at, update_id)) AS final_value,
       arg_min_null(cumulative, (published_at, update_id)) IS DISTINCT FROM arg_max_null(cumulative, (published_at, update_id)) AS changed
FROM messages GROUP BY {_KEY}""",
)

UPDATE_LATENESS_SQL = with_ctes(
    ["messages"],
    """
SELECT feed, CAST(CAST(timezone('UTC', published_at) AS DATE) - report_date AS INTEGER) AS lateness_days, COUNT(*) AS messages
FROM messages GROUP BY 1, 2""",
)

UPDATE_COUNTS_SQL = with_ctes(
    ["messages"],
    "SELECT feed, CAST(timezone('UTC', published_at) AS DATE) AS published_day, COUNT(*) AS messages "
    "FROM messages GROUP BY 1, 2",
)

DUPLICATE_DELIVERIES_SQL = """
SELECT update_id, COUNT(*) AS copies, COUNT(DISTINCT u) = 1 AS identical
FROM report_updates u GROUP BY update_id HAVING COUNT(*) > 1"""

_UPDATED_CLEAN = {
    "c_over": _overlay("c_long", "confirmed"),
    "d_over": _overlay("d_long", "deaths"),
    "merged2": _MERGED.replace("c_long c", "c_over c").replace("d_long d", "d_over d"),
    "clean2": _CLEAN.replace("FROM merged", "FROM merged2"),
}

APPLIED_UPDATES_SQL = with_ctes(["c_long", "d_long", "winners"], "SELECT * FROM clean2", _UPDATED_CLEAN)

_COUNTRY_AFTER = {
    **_UPDATED_CLEAN,
    "staging2": _STAGING.replace("FROM clean_table", "FROM clean2"),
    "country2": _COUNTRY.replace("FROM staging_daily", "FROM staging2"),
}

RESTATED_COUNTRY_DAILY_SQL = with_ctes(["c_long", "d_long", "winners"], "SELECT * FROM country2", _COUNTRY_AFTER)

CHANGED_COUNTRY_DAYS_SQL = with_ctes(
    ["country_daily", "winners"],
    """
SELECT COALESCE(b.country_region, a.country_region) AS country_region, COALESCE(b.report_date, a.report_date) AS report_date,
       b.cumulative_confirmed AS confirmed_before, a.cumulative_confirmed AS confirmed_after,
       b.cumulative_deaths AS deaths_before, a.cumulative_deaths AS deaths_after,
       CASE WHEN b.country_region IS NULL THEN 'added' WHEN a.country_region IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM country_daily b FULL OUTER JOIN country2 a ON a.country_region = b.country_region AND a.report_date = b.report_date
WHERE b.country_region IS NULL OR a.country_region IS NULL
   OR (b.cumulative_confirmed, b.cumulative_deaths, b.new_confirmed, b.new_deaths, b.had_data_correction)
      IS DISTINCT FROM (a.cumulative_confirmed, a.cumulative_deaths, a.new_confirmed, a.new_deaths, a.had_data_correction)""",
    _COUNTRY_AFTER,
)

RESTATEMENT_SUMMARY_SQL = with_ctes(
    ["c_long", "d_long", "winners"],
    """
SELECT feed, country_region, COUNT(*) AS keys,
       COUNT(*) FILTER (WHERE n IS NULL) AS new_keys,
       COUNT(*) FILTER (WHERE n IS NOT NULL AND differs) AS changed_keys,
       COUNT(*) FILTER (WHERE n IS NOT NULL AND NOT differs) AS unchanged_keys
FROM (
  SELECT w.feed, w.country_region, COUNT(l.date) AS n0,
         CASE WHEN COUNT(l.date) = 0 THEN NULL ELSE COUNT(l.date) END AS n,
         COALESCE(bool_or(l.cumulative IS DISTINCT FROM w.cumulative), false) AS differs
  FROM winners w
  LEFT JOIN (SELECT 'confirmed' AS feed, * FROM c_long UNION ALL SELECT 'deaths', * FROM d_long) l
    ON l.feed = w.feed AND l.province_state = w.province_state AND l.country_region = w.country_region
   AND l.latitude IS NOT DISTINCT FROM w.latitude AND l.longitude IS NOT DISTINCT FROM w.longitude
   AND l.date = w.report_date
  GROUP BY w.feed, w.province_state, w.country_region, w.latitude, w.longitude, w.report_date
) GROUP BY 1, 2""",
)


def reference_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "unpivot_wide": UNPIVOT_WIDE_SQL,
        "clean_locations": CLEAN_LOCATIONS_SQL,
        "canonicalize_names": CANONICAL_NAMES_SQL,
        "alias_collisions": ALIAS_COLLISIONS_SQL,
        "country_name_variants": NAME_VARIANTS_SQL,
        "merge_measures": MERGED_MEASURES_SQL,
        "cumulative_to_daily": CONFIRMED_DAILY_CHANGES_SQL,
        "clean_table": CLEAN_TABLE_SQL,
        "parquet_checkpoint": CLEAN_TABLE_SQL,
        "correction_events": CORRECTION_EVENTS_SQL,
        "staging_daily": STAGING_DAILY_SQL,
        "country_daily": COUNTRY_DAILY_SQL,
        "global_daily": GLOBAL_DAILY_SQL,
        "quality_gate": QUALITY_GATE_SQL,
        "gate_failure_rows": GATE_FAILURE_ROWS_SQL,
        "mart_tests": MART_TESTS_SQL,
        "full_refresh_table": FULL_REFRESH_COUNT_SQL,
        "daily_refresh": REFRESH_COUNTS_SQL,
        "write_by_month": ROWS_BY_MONTH_SQL,
        "backfill_country_range": COUNTRY_RANGE_SQL,
        "weekly_country_summary": WEEKLY_COUNTRY_SQL,
        "monthly_global_summary": MONTHLY_GLOBAL_SQL,
        "country_peak_day": PEAK_DAY_SQL,
        "top_countries_daily": TOP_COUNTRIES_SQL,
        "province_share_latest": PROVINCE_SHARE_SQL,
        "correction_rate_by_country": CORRECTION_RATE_SQL,
        "series_reconciliation": SERIES_RECONCILIATION_SQL,
        "global_consistency_check": GLOBAL_CONSISTENCY_SQL,
        "location_coverage": LOCATION_COVERAGE_SQL,
        "duplicate_location_keys": DUPLICATE_LOCATIONS_SQL,
        "late_reporting_locations": LATE_REPORTING_SQL,
        "latest_kpis": LATEST_KPIS_SQL,
        "global_trend": GLOBAL_TREND_SQL,
        "country_list": COUNTRY_LIST_SQL,
        "default_countries": DEFAULT_COUNTRIES_SQL,
        "compare_countries": COMPARE_COUNTRIES_SQL,
        "latest_rate": LATEST_RATE_SQL,
        "latest_country_rows": LATEST_COUNTRY_ROWS_SQL,
        "first_corrections": FIRST_CORRECTIONS_SQL,
        "count_flagged_countries": FLAGGED_COUNTRIES_SQL,
        "correction_summary": CORRECTION_SUMMARY_SQL,
        "latest_update_values": LATEST_UPDATE_VALUES_SQL,
        "stream_latest_values": LATEST_UPDATE_VALUES_SQL,
        "stream_update_counts": UPDATE_COUNTS_SQL,
        "as_of_snapshot": AS_OF_SNAPSHOT_SQL,
        "update_quarantine": QUARANTINE_SQL,
        "revision_history": REVISION_HISTORY_SQL,
        "update_lateness": UPDATE_LATENESS_SQL,
        "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
        "apply_report_updates": APPLIED_UPDATES_SQL,
        "incremental_marts": RESTATED_COUNTRY_DAILY_SQL,
        "changed_country_days": CHANGED_COUNTRY_DAYS_SQL,
        "restatement_summary": RESTATEMENT_SUMMARY_SQL,
    }
