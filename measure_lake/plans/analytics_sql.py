"""Reference SQL for the county analytics, in the DuckDB dialect.

Tests run these statements in DuckDB over the same Parquet tables and compare
the rows with the Spark analytics; the library never executes them.
"""

from __future__ import annotations

from measure_lake.plans.reports_sql import USABLE_ROWS_SQL, _q
from measure_lake.schema import OZONE_DAYS, PM25_DAYS, PM25_PERSON_DAYS

_OZ = _q(OZONE_DAYS)

# Per (county_fips, year), year not NULL: mean of one measure's non-NULL values.
YEARLY_VALUES_SQL = f"""
SELECT county_fips, year, avg(value) AS value
FROM ({USABLE_ROWS_SQL}) u WHERE measure_name = {_OZ} AND year IS NOT NULL
GROUP BY county_fips, year
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH y AS ({YEARLY_VALUES_SQL})
SELECT county_fips, year, value,
       lag(year) OVER w AS prev_year, lag(value) OVER w AS prev_value,
       value - lag(value) OVER w AS change
FROM y WINDOW w AS (PARTITION BY county_fips ORDER BY year)
"""

ROLLING_THREE_YEAR_MEAN_SQL = f"""
WITH y AS ({YEARLY_VALUES_SQL})
SELECT county_fips, year, avg(value) OVER w AS mean_3y,
       CAST(count(value) OVER w AS INTEGER) AS years_used
FROM y WINDOW w AS (PARTITION BY county_fips ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

TREND_SLOPE_SQL = f"""
WITH y AS ({YEARLY_VALUES_SQL})
SELECT county_fips, CAST(count(*) AS INTEGER) AS n_years,
       regr_slope(value, CAST(year AS DOUBLE)) AS slope,
       regr_intercept(value, CAST(year AS DOUBLE)) AS intercept,
       CASE WHEN var_pop(value) > 0 THEN
         power(covar_pop(value, CAST(year AS DOUBLE))
               / sqrt(var_pop(value) * var_pop(CAST(year AS DOUBLE))), 2) END AS r2
FROM y WHERE value IS NOT NULL GROUP BY county_fips HAVING count(*) >= 3
"""

CROSS_MEASURE_CORRELATION_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL}),
a AS (SELECT county_fips, year, avg(value) AS v FROM u
      WHERE measure_name = {_OZ} AND year IS NOT NULL GROUP BY ALL),
b AS (SELECT county_fips, year, avg(value) AS v FROM u
      WHERE measure_name = {_q(PM25_DAYS)} AND year IS NOT NULL GROUP BY ALL),
p AS (SELECT substring(a.county_fips, 1, 2) AS state_fips, a.v AS x, b.v AS y
      FROM a JOIN b ON a.county_fips = b.county_fips AND a.year = b.year
      WHERE a.v IS NOT NULL AND b.v IS NOT NULL)
SELECT state_fips, count(*) AS n_pairs,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS correlation
FROM p GROUP BY state_fips HAVING count(*) >= 3
"""

# Quartiles in exact decimal arithmetic: position p * (n - 1) in the sorted
# values, interpolated linearly between its neighbours.
VALUE_OUTLIERS_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL}),
s AS (SELECT measure_name, year, count(*) AS n,
             list_sort(list(CAST(value AS DECIMAL(18, 6)))) AS vs
      FROM u WHERE value IS NOT NULL GROUP BY measure_name, year),
p AS (SELECT *, CAST(0.25 * (n - 1) AS DECIMAL(18, 2)) AS p1, CAST(0.75 * (n - 1) AS DECIMAL(18, 2)) AS p3
      FROM s),
q AS (SELECT measure_name, year,
        vs[CAST(floor(p1) AS BIGINT) + 1]
          + (vs[CAST(ceil(p1) AS BIGINT) + 1] - vs[CAST(floor(p1) AS BIGINT) + 1]) * (p1 - floor(p1)) AS q1d,
        vs[CAST(floor(p3) AS BIGINT) + 1]
          + (vs[CAST(ceil(p3) AS BIGINT) + 1] - vs[CAST(floor(p3) AS BIGINT) + 1]) * (p3 - floor(p3)) AS q3d
      FROM p)
SELECT u.source_file, u.row_index, u.measure_name, u.year, u.county_fips, u.value,
       CAST(q.q1d AS DOUBLE) AS q1, CAST(q.q3d AS DOUBLE) AS q3
FROM u JOIN q ON u.measure_name IS NOT DISTINCT FROM q.measure_name
             AND u.year IS NOT DISTINCT FROM q.year
WHERE CAST(u.value AS DECIMAL(18, 6)) < q.q1d - 3 * (q.q3d - q.q1d)
   OR CAST(u.value AS DECIMAL(18, 6)) > q.q3d + 3 * (q.q3d - q.q1d)
"""

MISSING_YEAR_FILL_SQL = f"""
WITH y AS (SELECT * FROM ({YEARLY_VALUES_SQL}) WHERE value IS NOT NULL),
s AS (SELECT county_fips, min(year) AS lo, max(year) AS hi FROM y GROUP BY county_fips),
g AS (SELECT county_fips, CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS year FROM s),
j AS (SELECT g.county_fips, g.year, y.value FROM g LEFT JOIN y
        ON g.county_fips IS NOT DISTINCT FROM y.county_fips AND g.year = y.year),
b AS (SELECT j.*,
        (SELECT max(year) FROM y WHERE y.county_fips IS NOT DISTINCT FROM j.county_fips AND y.year <= j.year) AS py,
        (SELECT min(year) FROM y WHERE y.county_fips IS NOT DISTINCT FROM j.county_fips AND y.year >= j.year) AS ny
      FROM j)
SELECT b.county_fips, b.year,
       coalesce(b.value, p.value + (n.value - p.value) * ((b.year - b.py) / (b.ny - b.py))) AS value,
       b.value IS NULL AS filled
FROM b JOIN y p ON p.county_fips IS NOT DISTINCT FROM b.county_fips AND p.year = b.py
       JOIN y n ON n.county_fips IS NOT DISTINCT FROM b.county_fips AND n.year = b.ny
"""

COUNTY_COVERAGE_SQL = f"""
WITH r AS (SELECT DISTINCT year, county_fips FROM ({USABLE_ROWS_SQL}) u
           WHERE measure_name = {_OZ} AND year IS NOT NULL AND county_fips IS NOT NULL)
SELECT y.year, c.county_fips
FROM (SELECT DISTINCT year FROM r) y CROSS JOIN (SELECT DISTINCT county_fips FROM r) c
EXCEPT SELECT year, county_fips FROM r
"""

STATE_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(state_name, year) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       state_name, year, sum(value) AS total_value, count(*) AS rows
FROM ({USABLE_ROWS_SQL}) u WHERE measure_name = {_OZ}
GROUP BY ROLLUP (state_name, year)
"""

COUNTY_RANK_WITHIN_STATE_SQL = f"""
WITH c AS (SELECT state_name, year, county_fips, max(value) AS value
           FROM ({USABLE_ROWS_SQL}) u WHERE measure_name = {_OZ} AND year IS NOT NULL
           GROUP BY ALL HAVING max(value) IS NOT NULL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY state_name, year ORDER BY value DESC) AS INTEGER) AS rank
FROM c
"""

TOP_COUNTIES_BY_TOTAL_SQL = f"""
WITH t AS (SELECT county_fips, sum(value) AS total_value
           FROM ({USABLE_ROWS_SQL}) u WHERE measure_name = {_OZ} AND county_fips IS NOT NULL
           GROUP BY county_fips HAVING sum(value) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_value DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 20
"""

EXCEEDANCE_STREAKS_SQL = f"""
WITH e AS (SELECT DISTINCT county_fips, year FROM ({USABLE_ROWS_SQL}) u
           WHERE measure_name = {_OZ} AND year IS NOT NULL AND value > 0),
g AS (SELECT county_fips, year, year - row_number() OVER (PARTITION BY county_fips ORDER BY year) AS grp FROM e),
r AS (SELECT county_fips, CAST(count(*) AS INTEGER) AS longest_streak,
             CAST(min(year) AS INTEGER) AS streak_start, CAST(max(year) AS INTEGER) AS streak_end
      FROM g GROUP BY county_fips, grp)
SELECT county_fips, longest_streak, streak_start, streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY county_fips ORDER BY longest_streak DESC, streak_start) AS k
  FROM r) WHERE k = 1
"""

STATE_SHARE_OF_YEAR_SQL = f"""
WITH s AS (SELECT year, state_name, sum(value) AS state_total
           FROM ({USABLE_ROWS_SQL}) u WHERE measure_name = {_OZ} GROUP BY year, state_name)
SELECT year, state_name, state_total, sum(state_total) OVER (PARTITION BY year) AS year_total,
       CASE WHEN sum(state_total) OVER (PARTITION BY year) <> 0
            THEN state_total / sum(state_total) OVER (PARTITION BY year) END AS share
FROM s
"""

CUMULATIVE_STATE_TOTALS_SQL = f"""
WITH s AS (SELECT state_name, year, sum(value) AS year_total
           FROM ({USABLE_ROWS_SQL}) u WHERE measure_name = {_OZ} AND year IS NOT NULL
           GROUP BY state_name, year)
SELECT state_name, year, year_total,
       sum(year_total) OVER (PARTITION BY state_name ORDER BY year
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_total
FROM s
"""

STATE_MEDIAN_EXACT_SQL = f"""
SELECT state_name, year, count(*) AS n, median(value) AS median_value
FROM ({USABLE_ROWS_SQL}) u WHERE measure_name = {_OZ} AND value IS NOT NULL
GROUP BY state_name, year
"""

MONITOR_VS_MODELED_SQL = f"""
WITH a AS (SELECT county_fips, year,
             avg(CASE WHEN data_origin = 'Monitor Only' THEN value END) AS monitor_value,
             avg(CASE WHEN data_origin = 'Modeled' THEN value END) AS modeled_value
           FROM ({USABLE_ROWS_SQL}) u
           WHERE measure_name = {_q(PM25_PERSON_DAYS)} AND year IS NOT NULL
           GROUP BY county_fips, year)
SELECT *, modeled_value - monitor_value AS difference FROM a
WHERE monitor_value IS NOT NULL AND modeled_value IS NOT NULL
"""

APPROX_DISTINCT_COUNTIES_SQL = f"""
SELECT measure_name, year, count(DISTINCT county_fips) AS counties, count(*) AS rows
FROM ({USABLE_ROWS_SQL}) u GROUP BY measure_name, year
"""

ORACLE = {
    "year_over_year_change": YEAR_OVER_YEAR_CHANGE_SQL,
    "rolling_three_year_mean": ROLLING_THREE_YEAR_MEAN_SQL,
    "trend_slope": TREND_SLOPE_SQL,
    "cross_measure_correlation": CROSS_MEASURE_CORRELATION_SQL,
    "value_outliers": VALUE_OUTLIERS_SQL,
    "missing_year_fill": MISSING_YEAR_FILL_SQL,
    "county_coverage": COUNTY_COVERAGE_SQL,
    "state_rollup": STATE_ROLLUP_SQL,
    "county_rank_within_state": COUNTY_RANK_WITHIN_STATE_SQL,
    "top_counties_by_total": TOP_COUNTIES_BY_TOTAL_SQL,
    "exceedance_streaks": EXCEEDANCE_STREAKS_SQL,
    "state_share_of_year": STATE_SHARE_OF_YEAR_SQL,
    "cumulative_state_totals": CUMULATIVE_STATE_TOTALS_SQL,
    "state_median_exact": STATE_MEDIAN_EXACT_SQL,
    "monitor_vs_modeled": MONITOR_VS_MODELED_SQL,
    "approx_distinct_counties": APPROX_DISTINCT_COUNTIES_SQL,
}
