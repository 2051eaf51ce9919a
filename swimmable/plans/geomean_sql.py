"""DuckDB reference queries for the geometric-mean method reports."""

from swimmable.plans.inputs_sql import (
    MONTH_LABELS,
    PAIRING_COLUMNS,
    PAIRING_LABEL,
    SAMPLE_COLUMNS,
    SAMPLES,
    null_safe_equals,
)

_IN_SCOPE = "(site_type = 'Lake/Reservoir' OR orw = 'Y')"
_FAILURE_CONDITION = "round(geomean, 9) >= if(season = 'PRIMARY', 126, 630)"
THIRTY_DAY_WINDOW = (
    "ORDER BY collection_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW"
)


def geomean(over_clause: str = "", value: str = "result_value") -> str:
    """Build an aggregate or window expression for the geometric mean of non-negative values."""
    mean_log = f"avg(ln(CASE WHEN {value} > 0 THEN {value} END)) {over_clause}"
    return (
        f"CASE WHEN bool_or({value} = 0) {over_clause} THEN 0 ELSE exp({mean_log}) END"
    )


def valid_windows_sql(samples_sql: str) -> str:
    return f"""
SELECT *, if({_FAILURE_CONDITION}, 'FAIL', 'ATTAIN') AS assessment
FROM (
    SELECT DISTINCT ON ({PAIRING_COLUMNS}, collection_date) {PAIRING_COLUMNS}, collection_date AS window_end,
        count(*) OVER recent AS n_sample, {geomean("OVER recent")} AS geomean
    FROM ({samples_sql})
    WHERE {_IN_SCOPE}
    WINDOW recent AS (PARTITION BY {PAIRING_COLUMNS} {THIRTY_DAY_WINDOW})
)
WHERE n_sample >= 5
"""


def geomean_assessment_sql(samples_sql: str) -> str:
    return f"""
SELECT {PAIRING_COLUMNS}, count(*) AS n_windows, count(*) FILTER (assessment = 'FAIL') AS n_failing,
    max(geomean) AS max_geomean, max(assessment) AS assessment
FROM ({valid_windows_sql(samples_sql)})
GROUP BY ALL
"""


def _sequenced_samples_sql(samples_sql: str) -> str:
    return f"""
SELECT *, row_number() OVER in_order AS sample_num,
    (collection_date - lag(collection_date, 4) OVER in_order)::INT AS lag_days,
    count(*) OVER recent AS width, {geomean("OVER recent")} AS window_mean
FROM ({samples_sql})
WHERE {_IN_SCOPE}
WINDOW recent AS (PARTITION BY {PAIRING_COLUMNS} {THIRTY_DAY_WINDOW}),
    in_order AS (
        PARTITION BY {PAIRING_COLUMNS} ORDER BY collection_date, measurement_id, ws_sqmi NULLS LAST
    )
"""


def window_detail_sql(samples_sql: str) -> str:
    return f"""
SELECT {SAMPLE_COLUMNS}, {MONTH_LABELS}, season, {PAIRING_LABEL} AS pairing, lag_days,
    CASE WHEN lag_days <= 30 THEN window_mean END AS roll_geo
FROM ({_sequenced_samples_sql(samples_sql)})
QUALIFY min(lag_days) OVER (PARTITION BY {PAIRING_COLUMNS}) <= 30
"""


_IN_SCOPE_SAMPLES = f"SELECT * FROM ({SAMPLES}) WHERE {_IN_SCOPE}"
_SEQUENCED_SAMPLES = _sequenced_samples_sql(SAMPLES)

GEOMETRIC_MEAN_ASSESSMENT = geomean_assessment_sql(SAMPLES)

GEOMETRIC_MEAN_DETAIL = window_detail_sql(SAMPLES)

GEOMETRIC_MEAN_WINDOWS = valid_windows_sql(SAMPLES)

GM_DATA_SUFFICIENCY = f"""
SELECT {PAIRING_COLUMNS}, count(*) AS n_sample, min(lag_days) AS min_span_days,
    CASE
        WHEN n_sample < 5 THEN 'TOO_FEW'
        WHEN min_span_days > 30 THEN 'TOO_SPARSE'
        ELSE 'DENSE'
    END AS status
FROM ({_SEQUENCED_SAMPLES})
GROUP BY {PAIRING_COLUMNS}
"""

UNDERSAMPLED_GROUPS = f"""
SELECT {PAIRING_COLUMNS}, count(*) AS n_sample
FROM ({SAMPLES})
WHERE site_type != 'Lake/Reservoir' AND orw != 'Y'
GROUP BY ALL
HAVING count(*) < 5
"""

TRAILING_SAMPLE_COUNTS = f"""
SELECT DISTINCT {PAIRING_COLUMNS}, collection_date AS window_end, collection_date - 30 AS window_start,
    count(*) OVER (PARTITION BY {PAIRING_COLUMNS} {THIRTY_DAY_WINDOW}) AS n_own,
    count(*) OVER ({THIRTY_DAY_WINDOW}) AS n_all
FROM ({_IN_SCOPE_SAMPLES})
"""

ROLLING_GEOMEAN_BY_WIDTH = f"""
SELECT {PAIRING_COLUMNS}, sample_num, measurement_id, collection_date AS date_sampled, width,
    CASE WHEN sample_num >= width THEN {geomean("OVER last_rows")} END AS roll_geo
FROM ({_SEQUENCED_SAMPLES})
WINDOW last_rows AS (
    PARTITION BY {PAIRING_COLUMNS} ORDER BY sample_num ROWS BETWEEN width - 1 PRECEDING AND CURRENT ROW
)
"""

ROLLING_GEOMEAN_LAST5 = f"""
SELECT {PAIRING_COLUMNS}, sample_num, measurement_id, collection_date AS date_sampled, lag_days,
    CASE WHEN lag_days <= 30 THEN {geomean("OVER last_five")} END AS last5_geo
FROM ({_SEQUENCED_SAMPLES})
WINDOW last_five AS (
    PARTITION BY {PAIRING_COLUMNS} ORDER BY sample_num ROWS BETWEEN 4 PRECEDING AND CURRENT ROW
)
"""

GM_EVERY_WINDOW_COMPARISON = f"""
WITH daily AS (
    SELECT {PAIRING_COLUMNS}, window_end, {geomean()} AS geomean
    FROM (SELECT *, collection_date + unnest(range(31))::INT AS window_end FROM ({_IN_SCOPE_SAMPLES}))
    GROUP BY ALL
    HAVING count(*) >= 5
), pairings AS (
    SELECT {PAIRING_COLUMNS}, count(*) AS n_daily_windows, count(*) FILTER ({_FAILURE_CONDITION}) AS n_daily_failing
    FROM daily
    GROUP BY ALL
)
SELECT a.au, a.season, a.site_type, a.orw, a.n_windows AS n_sample_windows,
    a.assessment AS sample_assessment, n_daily_windows, n_daily_failing,
    if(n_daily_failing > 0, 'FAIL', 'ATTAIN') AS daily_assessment
FROM ({GEOMETRIC_MEAN_ASSESSMENT}) a
JOIN pairings p ON {null_safe_equals("a", "p")}
"""

GM_FAILURE_EPISODES = f"""
WITH marked AS (
    SELECT *, coalesce(
        lag(assessment) OVER in_order = 'FAIL' AND window_end - lag(window_end) OVER in_order <= 30,
        false
    ) AS continues
    FROM ({GEOMETRIC_MEAN_WINDOWS})
    WINDOW in_order AS (PARTITION BY {PAIRING_COLUMNS} ORDER BY window_end)
), started AS (
    SELECT *, max(window_end) FILTER (NOT continues) OVER (
        PARTITION BY {PAIRING_COLUMNS} ORDER BY window_end
    ) AS start_date
    FROM marked
    WHERE assessment = 'FAIL'
)
SELECT {PAIRING_COLUMNS}, start_date, max(window_end) AS end_date, count(*) AS n_windows,
    max(geomean) AS peak_geomean
FROM started
GROUP BY ALL
"""

GM_WORST_WINDOW_SAMPLES = f"""
WITH worst AS (
    SELECT * FROM ({GEOMETRIC_MEAN_WINDOWS})
    QUALIFY bool_or(assessment = 'FAIL') OVER (PARTITION BY {PAIRING_COLUMNS}) AND row_number() OVER (
        PARTITION BY {PAIRING_COLUMNS} ORDER BY round(geomean, 6) DESC, window_end
    ) = 1
)
SELECT w.au, w.season, w.site_type, w.orw, measurement_id, site_id AS station_id,
    collection_date AS date_sampled, result_value, count(*) AS n_copies, window_end, geomean
FROM worst w
JOIN ({_IN_SCOPE_SAMPLES}) s ON {null_safe_equals("w", "s")} AND collection_date BETWEEN window_end - 30 AND window_end
GROUP BY ALL
"""
