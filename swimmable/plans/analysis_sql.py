"""DuckDB reference queries for the exact, non-iterative statistics."""

from swimmable.plans.inputs_sql import POSITIVE_RESULT, USABLE_E_COLI, VALID_RESULT

UNIT_TRENDS = f"""
WITH levels AS (
    SELECT au, year(date_sampled) AS year, month(date_sampled) AS month,
        list_sort(list(result_value))[(count(*) + 1) // 2] AS level
    FROM measurements
    JOIN (SELECT DISTINCT station_id, au FROM station_units WHERE au IS NOT NULL) USING (station_id)
    WHERE {USABLE_E_COLI} AND {VALID_RESULT} AND year(date_sampled) BETWEEN 2015 AND 2024
    GROUP BY ALL
), slopes AS (
    SELECT a.au, (b.level - a.level) / (b.year - a.year) AS slope
    FROM levels a
    JOIN levels b ON a.au = b.au AND a.month = b.month AND a.year < b.year
)
SELECT au, count(*) AS n_pairs, sum(sign(slope))::BIGINT AS kendall_s,
    list_sort(list(slope))[(count(*) + 1) // 2] AS sen_slope
FROM slopes
GROUP BY au
HAVING count(*) >= 10
"""

INDICATOR_REGRESSION = f"""
WITH levels AS (
    SELECT station_id, date_sampled, lower(parameter_name) AS name,
        avg(log10(result_value)) AS level
    FROM measurements
    WHERE lower(usability) = 'use' AND {POSITIVE_RESULT}
    GROUP BY ALL
)
SELECT station_id, x.name AS indicator, count(*) AS n_pairs, regr_slope(y.level, x.level) AS slope,
    regr_intercept(y.level, x.level) AS intercept, corr(y.level, x.level) AS correlation
FROM levels x
JOIN levels y USING (station_id, date_sampled)
WHERE x.name IN ('turbidity', 'enterococci', 'fecal coliform') AND y.name = 'escherichia coli'
GROUP BY ALL
HAVING count(*) >= 8 AND max(x.level) - min(x.level) > 0.01 AND max(y.level) - min(y.level) > 0.01
"""
