"""DuckDB reference queries that compute the hospital jobs' expected output from the landing tables."""

from martwright.plans.sql import snap_to_zero_sql


def _round_to_bigint_sql(value: str) -> str:
    return f"CAST(sign({value}) * floor(abs({value}) + 0.5000001) AS BIGINT)"


_TREND_LINES_SQL = """
SELECT country, lmic,
       count(year) AS observations, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(DISTINCT year) > 1 THEN regr_slope(hospitals, year) END AS slope,
       CASE WHEN count(DISTINCT year) > 1 THEN regr_intercept(hospitals, year) END AS intercept
FROM (SELECT *, CASE WHEN hospitals IS NOT NULL THEN report_year END AS year FROM hospital_years)
GROUP BY country, lmic
"""

TREND_FIT_SQL = f"""
SELECT * REPLACE ({snap_to_zero_sql("slope")} AS slope, {snap_to_zero_sql("intercept")} AS intercept) FROM ({_TREND_LINES_SQL})
"""

_HISTORY_AND_FORECAST_SQL = f"""
WITH combined AS (
    SELECT country, lmic, population, incidence, throughput, report_year AS year, hospitals, false AS projected
    FROM hospital_years
    UNION ALL
    SELECT p.*, {_round_to_bigint_sql("l.slope * p.year + l.intercept")}, true
    FROM (
        SELECT *, CAST(unnest(range(2023, 2031)) AS INTEGER) AS year
        FROM (SELECT DISTINCT country, lmic, population, incidence, throughput FROM hospital_years)
    ) p
    LEFT JOIN ({_TREND_LINES_SQL}) l ON l.country = p.country
), demand AS (
    SELECT *, incidence / 100000 * population AS strokes, strokes / nullif(throughput, 0) AS centres
    FROM combined
)
SELECT country, lmic, population, incidence, throughput, {_round_to_bigint_sql("strokes")} AS cases,
       CASE WHEN centres < 1 THEN 1 ELSE {_round_to_bigint_sql("centres")} END AS centres_needed,
       CAST(year AS VARCHAR) AS report_year, hospitals, year, projected
FROM demand
"""

FORECAST_TABLE_SQL = (
    f"SELECT * EXCLUDE (year, projected) FROM ({_HISTORY_AND_FORECAST_SQL})"
)

CENTRE_NEED_SQL = (
    f"SELECT DISTINCT * EXCLUDE (report_year, hospitals) FROM ({FORECAST_TABLE_SQL})"
)

PROJECTION_SQL = f"""
SELECT country, lmic, population, incidence, throughput, year AS report_year, hospitals
FROM ({_HISTORY_AND_FORECAST_SQL}) WHERE projected
"""

FORECAST_CAPPED_SQL = f"""
WITH RECURSIVE stored AS ({_HISTORY_AND_FORECAST_SQL}),
flagged AS (
    SELECT *, coalesce(country IN (
        SELECT country FROM stored WHERE year >= 2022 AND country IS NOT NULL
        GROUP BY country, year HAVING count(*) > 1
    ), false) AS ambiguous
    FROM stored
), series AS (
    SELECT country, year, hospitals AS v, centres_needed AS c,
           row_number() OVER (PARTITION BY country ORDER BY year) AS step
    FROM flagged WHERE NOT ambiguous AND country IS NOT NULL AND year >= 2022
), walk AS (
    SELECT DISTINCT country, 0::BIGINT AS step, NULL::INTEGER AS year, NULL::BIGINT AS adjusted FROM series
    UNION ALL
    SELECT s.country, s.step, s.year,
           CASE WHEN s.year < 2023 OR s.v < s.c THEN s.v
                WHEN w.year = s.year - 1 THEN CASE WHEN w.adjusted < s.c THEN s.c ELSE w.adjusted END END
    FROM walk w JOIN series s ON s.country = w.country AND s.step = w.step + 1
)
SELECT f.* EXCLUDE (year, projected)
           REPLACE (CASE WHEN w.year IS NULL THEN f.hospitals ELSE w.adjusted END AS hospitals)
FROM flagged f LEFT JOIN walk w ON w.country = f.country AND w.year = f.year
"""

CLEAN_PANEL_SQL = """
SELECT country, report_year, ropu, lmic, population, incidence, throughput, hospitals
FROM hospital_years WHERE country IS NOT NULL AND report_year IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, report_year
    ORDER BY loaded_at DESC, hospitals DESC NULLS LAST, population DESC NULLS LAST, incidence DESC NULLS LAST,
             throughput DESC NULLS LAST, lmic DESC NULLS LAST, ropu DESC NULLS LAST
)
"""

_NON_NULL_COUNTS_SQL = f"SELECT country, report_year, hospitals FROM ({CLEAN_PANEL_SQL}) WHERE hospitals IS NOT NULL"

CORRECTIONS_UPDATE_SQL = """
WITH corrections AS (
    SELECT * FROM hospital_years WHERE loaded_at >= TIMESTAMP '2023-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, report_year ORDER BY loaded_at DESC, hospitals DESC NULLS LAST
    )
)
SELECT t.country, t.report_year, t.hospitals AS old_hospitals,
       CASE WHEN c.country IS NULL THEN t.hospitals ELSE c.hospitals END AS hospitals,
       c.country IS NOT NULL AS updated
FROM hospital_years t LEFT JOIN corrections c ON c.country = t.country AND c.report_year = t.report_year
WHERE t.loaded_at < TIMESTAMP '2023-01-01'
"""

YEAR_OVER_YEAR_SQL = f"""
SELECT country, report_year, hospitals, CAST(row_number() OVER in_order AS INTEGER) AS report_no,
       lag(report_year) OVER in_order AS previous_year, lag(hospitals) OVER in_order AS previous_hospitals,
       hospitals - lag(hospitals) OVER in_order AS change,
       max(hospitals) OVER (PARTITION BY country) AS peak_hospitals
FROM ({CLEAN_PANEL_SQL}) WINDOW in_order AS (PARTITION BY country ORDER BY report_year)
"""

RESTATEMENTS_SQL = """
WITH loads AS (
    SELECT country, report_year, loaded_at, max(hospitals) AS reported
    FROM hospital_years WHERE country IS NOT NULL AND report_year IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT *, NOT EXISTS (
        FROM loads later
        WHERE later.country = l.country AND later.report_year = l.report_year AND later.loaded_at > l.loaded_at
          AND later.reported IS DISTINCT FROM l.reported
    ) AS still_holds
    FROM loads l
)
SELECT *, hospitals - first_hospitals AS revision
FROM (
    SELECT country, report_year, first(reported ORDER BY loaded_at) AS first_hospitals,
           last(reported ORDER BY loaded_at) AS hospitals,
           CAST((min(loaded_at) FILTER (still_holds))::DATE - min(loaded_at)::DATE AS INTEGER) AS days_to_latest
    FROM judged GROUP BY country, report_year
)
WHERE hospitals IS DISTINCT FROM first_hospitals
"""

GAP_FILL_SQL = f"""
WITH known AS ({_NON_NULL_COUNTS_SQL}),
grid AS (
    SELECT country, CAST(unnest(range(min(report_year), max(report_year) + 1)) AS INTEGER) AS report_year
    FROM known GROUP BY country
)
SELECT g.country, g.report_year,
       a.hospitals + (b.hospitals - a.hospitals) * (g.report_year - a.report_year)
                     / greatest(b.report_year - a.report_year, 1) AS hospitals,
       a.report_year < g.report_year AS filled
FROM grid g
ASOF JOIN known a ON a.country = g.country AND a.report_year <= g.report_year
ASOF JOIN known b ON b.country = g.country AND b.report_year >= g.report_year
"""

PANEL_VALIDATION_SQL = """
SELECT country, count(*) AS row_count,
       count(DISTINCT report_year) FILTER (hospitals IS NOT NULL) AS usable_years,
       count(DISTINCT report_year) FILTER (rows_of_year > 1) AS repeated_years,
       coalesce(max(report_year) - min(report_year) + 1 - count(DISTINCT report_year), 0) AS missing_years,
       count(DISTINCT (lmic, population, incidence, throughput)) AS attribute_sets,
       count(*) FILTER (report_year + population + incidence + throughput IS NULL
                        OR throughput = 0 OR hospitals < 0) AS bad_rows,
       country IS NOT NULL AND usable_years > 1 AND attribute_sets = 1 AND repeated_years + bad_rows = 0 AS ready
FROM (SELECT *, count(*) OVER (PARTITION BY country, report_year) AS rows_of_year FROM hospital_years)
GROUP BY country
"""

REGIONAL_SHORTFALL_SQL = f"""
WITH countries AS (
    SELECT (SELECT max(ropu) FROM hospital_years h WHERE h.country = f.country) AS ropu,
           CAST(report_year AS INTEGER) AS year, greatest(hospitals, 0) AS expected, centres_needed AS need
    FROM ({FORECAST_CAPPED_SQL}) f
    WHERE NOT ambiguous AND country IS NOT NULL AND hospitals IS NOT NULL AND centres_needed IS NOT NULL
)
SELECT ropu, year AS report_year, count(*) AS countries, sum(expected)::BIGINT AS hospitals,
       sum(need)::BIGINT AS centres_needed, sum(need - least(need, expected))::BIGINT AS shortfall,
       count(*) FILTER (need > expected) AS countries_short
FROM countries WHERE year BETWEEN 2023 AND 2030 GROUP BY ropu, year
"""

YEAR_NEED_IS_MET_SQL = f"""
SELECT *, CASE WHEN centres_needed IS NULL OR hospitals_2030 IS NULL THEN 'unknown'
               WHEN first_year IS NULL THEN 'short'
               WHEN hospitals_2030 < centres_needed THEN 'falls_back' ELSE 'met' END AS outlook
FROM (
    SELECT country, min(centres_needed) AS centres_needed, min(hospitals) FILTER (year = 2030) AS hospitals_2030,
           min(year) FILTER (hospitals >= centres_needed) AS first_year
    FROM ({_HISTORY_AND_FORECAST_SQL}) WHERE projected AND country IS NOT NULL
    GROUP BY country HAVING count(*) = count(DISTINCT year)
)
"""

BACKTEST_SQL = f"""
WITH known AS ({_NON_NULL_COUNTS_SQL}),
errors AS (
    SELECT t.origin_year, t.report_year - t.origin_year AS horizon,
           regr_intercept(p.hospitals, p.report_year - t.report_year) - t.hospitals AS error,
           arg_max(p.hospitals, p.report_year) - t.hospitals AS naive_error
    FROM (SELECT *, CAST(unnest(range(2015, 2022)) AS INTEGER) AS origin_year FROM known) t
    JOIN known p ON p.country = t.country AND p.report_year <= t.origin_year
    WHERE t.report_year - t.origin_year BETWEEN 1 AND 8
    GROUP BY t.country, t.origin_year, t.report_year, t.hospitals HAVING count(*) > 1
)
SELECT origin_year, horizon, count(*) AS forecasts, {snap_to_zero_sql("avg(abs(error))")} AS mae,
       {snap_to_zero_sql("sqrt(avg(error * error))")} AS rmse, {snap_to_zero_sql("avg(abs(naive_error))")} AS naive_mae
FROM errors GROUP BY origin_year, horizon
"""

UNCERTAINTY_SQL = f"""
WITH centred AS (
    SELECT *, avg(report_year) OVER series AS mean_year, avg(hospitals) OVER series AS mean_count,
           regr_slope(hospitals, report_year) OVER series AS slope
    FROM ({_NON_NULL_COUNTS_SQL}) WINDOW series AS (PARTITION BY country)
), fits AS (
    SELECT country, count(*) AS n, min(mean_year) AS x, min(mean_count) AS y, min(slope) AS b,
           sum((hospitals - mean_count - slope * (report_year - mean_year)) ** 2) AS residuals,
           sum((report_year - mean_year) ** 2) AS spread
    FROM centred GROUP BY country HAVING n > 2
), years AS (
    SELECT *, y + b * (year - x) AS value, sqrt(residuals / (n - 2) * (1 + 1 / n + (year - x) ** 2 / spread)) AS se
    FROM (SELECT *, CAST(unnest(range(2023, 2031)) AS INTEGER) AS year FROM fits)
)
SELECT country, year AS report_year, n AS observations, {snap_to_zero_sql("value", "0.001")} AS prediction,
       {snap_to_zero_sql("se", "0.001")} AS standard_error
FROM years
"""

SATURATION_TARGETS_SQL = f"""
WITH usable AS (SELECT * FROM ({_NON_NULL_COUNTS_SQL}) WHERE hospitals >= 0)
SELECT country, report_year, hospitals AS actual, last_known
FROM (
    SELECT country, unnest([2020, 2021, 2022]) AS report_year, last_known
    FROM (
        SELECT country, arg_max(hospitals, report_year) AS last_known FROM usable WHERE report_year <= 2019
        GROUP BY country HAVING count(*) >= 5
    )
) LEFT JOIN usable USING (country, report_year)
"""
