"""DuckDB reference queries for the individual-sample method reports."""

from swimmable.plans.inputs_sql import (
    MONTH_LABELS,
    PAIRING_COLUMNS,
    PAIRING_LABEL,
    SAMPLE_COLUMNS,
    SAMPLES,
    SEASON_INSTANCE,
    assessable_samples_sql,
    null_safe_equals,
)

WATERSHED_SEASON = """CASE
    WHEN season = 'PRIMARY' AND site_type = 'River/Stream' AND ws_sqmi < 10 THEN 'SECONDARY_WS'
    ELSE season
END"""

SAMPLE_LIMIT = """CASE
    WHEN season = 'SECONDARY_WS' THEN 2050
    WHEN site_type = 'River/Stream' AND orw = 'N' THEN if(season = 'PRIMARY', 410, 2050)
    WHEN site_type = 'River/Stream' AND orw = 'Y' THEN if(season = 'PRIMARY', 298, 1490)
    WHEN site_type = 'Lake/Reservoir' THEN if(season = 'PRIMARY', 298, 1490)
END"""

_ASSESSMENT_AGGREGATES = """
    count(*) AS n_sample,
    sum((result_value > criterion)::INT)::BIGINT AS n_exceed,
    n_exceed / n_sample AS exceed_rate,
    CASE
        WHEN exceed_rate >= 0.25 THEN 'FAIL'
        WHEN exceed_rate < 0.25 THEN 'ATTAIN'
        ELSE 'UNASSESSED'
    END AS assessment"""


def classified_samples_sql(samples_sql: str) -> str:
    return f"""
SELECT *, {SAMPLE_LIMIT} AS criterion,
    count(*) OVER (PARTITION BY {PAIRING_COLUMNS}, season_instance) AS instance_size
FROM (
    SELECT * REPLACE ({WATERSHED_SEASON} AS season) FROM ({samples_sql})
)
"""


def with_instances_sql(samples_sql: str, instance_expr: str = SEASON_INSTANCE) -> str:
    return f"SELECT *, {instance_expr} AS season_instance FROM ({samples_sql})"


def exceedance_rates_sql(samples_sql: str, instance_expr: str = SEASON_INSTANCE) -> str:
    return f"""
SELECT {PAIRING_COLUMNS}, {_ASSESSMENT_AGGREGATES}
FROM ({classified_samples_sql(with_instances_sql(samples_sql, instance_expr))})
WHERE instance_size >= 8
GROUP BY {PAIRING_COLUMNS}
"""


def pooled_detail_sql(samples_sql: str, instance_expr: str = SEASON_INSTANCE) -> str:
    return f"""
SELECT {SAMPLE_COLUMNS}, season_instance, {MONTH_LABELS}, season, {PAIRING_LABEL} AS pairing
FROM ({classified_samples_sql(with_instances_sql(samples_sql, instance_expr))})
WHERE instance_size >= 8
"""


CLASSIFIED_SAMPLES = classified_samples_sql(with_instances_sql(SAMPLES))

INDIVIDUAL_SAMPLE_ASSESSMENT = exceedance_rates_sql(SAMPLES)

INDIVIDUAL_SAMPLE_DETAIL = pooled_detail_sql(SAMPLES)

INDIVIDUAL_SAMPLE_BY_YEAR = f"""
SELECT {PAIRING_COLUMNS}, year(collection_date)::INT AS sample_year, {_ASSESSMENT_AGGREGATES}
FROM ({CLASSIFIED_SAMPLES})
GROUP BY {PAIRING_COLUMNS}, sample_year
HAVING count(*) >= 8
"""

SEASON_SAMPLE_COUNTS = f"""
SELECT {PAIRING_COLUMNS}, season_instance, count(*) AS n_sample, count(DISTINCT site_id) AS n_stations,
    count(DISTINCT collection_date) AS n_dates, count(*) >= 8 AS eligible
FROM ({CLASSIFIED_SAMPLES})
GROUP BY ALL
"""

EXCEEDANCE_FOLLOW_UP = f"""
WITH visits AS (
    SELECT au, site_id AS station_id, collection_date AS date_sampled,
        max(result_value) AS max_result, bool_or(result_value > criterion) AS high
    FROM ({CLASSIFIED_SAMPLES})
    WHERE criterion IS NOT NULL
    GROUP BY ALL
)
SELECT v.au, v.station_id, v.date_sampled, v.max_result,
    min(later.date_sampled - v.date_sampled)::INT AS days_to_next,
    (min(later.date_sampled - v.date_sampled) FILTER (NOT later.high))::INT AS days_to_clean
FROM visits v
LEFT JOIN visits later
    ON {null_safe_equals("v", "later", "au, station_id")} AND later.date_sampled > v.date_sampled
WHERE v.high
GROUP BY ALL
"""

STATION_INFLUENCE = f"""
WITH pooled AS (
    SELECT * FROM ({CLASSIFIED_SAMPLES}) WHERE instance_size >= 8 AND criterion IS NOT NULL
), stations AS (
    SELECT {PAIRING_COLUMNS}, site_id AS station_id, count(*) AS n_sample,
        count(*) FILTER (result_value > criterion) AS n_exceed
    FROM pooled
    GROUP BY ALL
), remaining AS (
    SELECT s.au, s.season, s.site_type, s.orw, s.station_id, p.season_instance,
        count(*) AS n, count(*) FILTER (p.result_value > p.criterion) AS n_high
    FROM stations s
    JOIN pooled p ON {null_safe_equals("s", "p")} AND p.site_id != s.station_id
    GROUP BY ALL
    HAVING count(*) >= 8
), judged AS (
    SELECT {PAIRING_COLUMNS}, station_id, if(4 * sum(n_high) >= sum(n), 'FAIL', 'ATTAIN') AS assessment
    FROM remaining
    GROUP BY ALL
)
SELECT s.*,
    rank() OVER (
        PARTITION BY s.au, s.season, s.site_type, s.orw ORDER BY s.n_exceed DESC
    )::INT AS exceed_rank,
    a.assessment, coalesce(j.assessment, 'NONE') AS assessment_without
FROM stations s
JOIN ({INDIVIDUAL_SAMPLE_ASSESSMENT}) a ON {null_safe_equals("s", "a")}
LEFT JOIN judged j ON {null_safe_equals("s", "j")} AND j.station_id = s.station_id
"""

THRESHOLD_SENSITIVITY = f"""
WITH grid AS (
    SELECT *, unnest([50, 100, 200]) AS limit_percent
    FROM (
        SELECT *, unnest([10, 25, 40]) AS fail_percent
        FROM (SELECT unnest([5, 8, 10]) AS min_samples)
    )
), pairings AS (
    SELECT min_samples, fail_percent, limit_percent, {PAIRING_COLUMNS}, count(*) AS n_sample,
        count(*) FILTER (result_value > criterion * limit_percent / 100) AS n_exceed
    FROM ({CLASSIFIED_SAMPLES})
    JOIN grid ON instance_size >= min_samples
    WHERE criterion IS NOT NULL
    GROUP BY ALL
)
SELECT min_samples, fail_percent, limit_percent, count(n_sample) AS n_assessed,
    count(*) FILTER (100 * n_exceed >= fail_percent * n_sample) AS n_fail,
    count(DISTINCT au) FILTER (100 * n_exceed >= fail_percent * n_sample) AS n_units_failing
FROM grid
LEFT JOIN pairings USING (min_samples, fail_percent, limit_percent)
GROUP BY ALL
"""

_ALL_ANALYTE_SAMPLES = """
SELECT au, station_type AS site_type, orw, date_sampled AS collection_date, result_value,
    lower(parameter_name) AS analyte
FROM measurements
JOIN sites USING (station_id)
JOIN station_units USING (station_id)
WHERE lower(usability) = 'use' AND date_sampled BETWEEN DATE '2018-04-01' AND DATE '2023-03-31'
"""

ASSESS_DRAFT_CRITERIA = f"""
WITH pooled AS (
    SELECT * FROM ({with_instances_sql(assessable_samples_sql(_ALL_ANALYTE_SAMPLES))})
    QUALIFY count(*) OVER (PARTITION BY analyte, {PAIRING_COLUMNS}, season_instance) >= 8
), ruled AS (
    SELECT c.rule_set, c.rule_id, c.criterion, p.*
    FROM pooled p
    JOIN draft_criteria c ON lower(c.parameter_name) = p.analyte
        AND (c.season IS NULL OR c.season = p.season)
        AND (c.site_type IS NULL OR c.site_type = p.site_type)
        AND (c.orw IS NULL OR c.orw = p.orw)
    QUALIFY rule_id = min(rule_id) OVER (
        PARTITION BY rule_set, analyte, p.au, p.season, p.site_type, p.orw
    )
)
SELECT rule_set, analyte, {PAIRING_COLUMNS}, rule_id, count(*) AS n_sample,
    count(*) FILTER (result_value > criterion) AS n_exceed,
    if(4 * n_exceed >= n_sample, 'FAIL', 'ATTAIN') AS assessment
FROM ruled
GROUP BY rule_set, analyte, {PAIRING_COLUMNS}, rule_id
"""
