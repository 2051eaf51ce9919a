"""DuckDB SQL equivalents of the daily and seasonal reports."""

from swimmable.plans.exceedance_sql import exceedance_rates_sql
from swimmable.plans.geomean_sql import geomean, geomean_assessment_sql
from swimmable.plans.inputs_sql import (
    EXTRACTED_SAMPLES,
    MONTH_LABELS,
    PAIRING_COLUMNS,
    SAMPLES,
    SEASON,
    SEASON_INSTANCE,
    USABLE_E_COLI,
    VALID_RESULT,
)

_CALENDAR = f"""
SELECT collection_date AS calendar_date, {MONTH_LABELS}, {SEASON} AS season,
    {SEASON_INSTANCE} AS season_instance
FROM (SELECT DATE '2018-04-01' + range::INT AS collection_date FROM range(1826))
"""

SEASON_CALENDAR = f"""
SELECT c.*, count(measurement_id) AS n_measurements, count(DISTINCT station_id) AS n_stations
FROM ({_CALENDAR}) c
LEFT JOIN (FROM measurements WHERE {USABLE_E_COLI}) ON date_sampled = calendar_date
GROUP BY ALL
"""

SEASON_PERIODS = f"""
SELECT season_instance, season, min(calendar_date) AS start_date, max(calendar_date) AS end_date,
    count(DISTINCT calendar_date)::INT AS n_days, count(measurement_id) AS n_sample,
    count(DISTINCT au) AS n_units
FROM ({_CALENDAR})
LEFT JOIN ({EXTRACTED_SAMPLES}) ON collection_date = calendar_date
GROUP BY ALL
"""

SEASON_GEOMETRIC_MEANS = f"""
SELECT au, {SEASON_INSTANCE} AS season_instance, count(*) AS n_rows, count(kept) AS n_valid,
    count(*) FILTER (kept = 0) AS n_zero, {geomean(value="kept")} AS geomean
FROM (SELECT *, CASE WHEN {VALID_RESULT} THEN result_value END AS kept FROM ({EXTRACTED_SAMPLES}))
GROUP BY ALL
"""


def calendar_results_sql(
    calendar_name: str, primary_predicate: str, instance_expr: str = "run"
) -> str:
    """Build SQL for both methods from a ``month_day`` predicate and season instance expression."""
    return f"""(
WITH seasoned AS (
    SELECT range::DATE AS collection_date, strftime(collection_date, '%m-%d') AS month_day,
        if({primary_predicate}, 'PRIMARY', 'SECONDARY') AS season
    FROM range(DATE '2018-04-01', DATE '2023-04-01', INTERVAL 1 DAY)
), runs AS (
    SELECT collection_date, season, collection_date - (row_number() OVER in_order)::INT AS run
    FROM seasoned
    WINDOW in_order AS (PARTITION BY season ORDER BY collection_date)
), samples AS (
    FROM (SELECT * EXCLUDE (season) FROM ({SAMPLES})) JOIN runs USING (collection_date)
)
SELECT '{calendar_name}' AS calendar_name, {PAIRING_COLUMNS}, 'IS' AS method, n_sample AS n_judged,
    n_exceed AS n_over, assessment
FROM ({exceedance_rates_sql("FROM samples", instance_expr)})
UNION ALL
SELECT '{calendar_name}', {PAIRING_COLUMNS}, 'GM', n_windows, n_failing, assessment FROM ({geomean_assessment_sql("FROM samples")})
)"""


_OVERRIDDEN_SEASON_INSTANCE = f"""CASE
    WHEN collection_date BETWEEN '2019-05-01' AND '2019-05-19' THEN 'Secondary2'
    WHEN collection_date BETWEEN '2020-05-01' AND '2020-06-14' THEN NULL
    WHEN collection_date BETWEEN '2021-08-01' AND '2021-09-30' THEN NULL
    ELSE {SEASON_INSTANCE}
END"""

ASSESS_SEASON_CALENDARS = " UNION ALL ".join(
    [
        calendar_results_sql("mid_month", "month_day BETWEEN '05-15' AND '09-15'"),
        calendar_results_sql("winter", "month_day >= '11-01' OR month_day <= '03-31'"),
        calendar_results_sql(
            "listed",
            "month_day BETWEEN '05-01' AND '09-30'",
            _OVERRIDDEN_SEASON_INSTANCE,
        ),
    ]
)
