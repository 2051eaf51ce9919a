"""DuckDB reference queries for the data quality checks on the input tables."""

from swimmable.plans.cycle_sql import ASSESS_CYCLE, PASSED_QUALITY_CHECK
from swimmable.plans.exceedance_sql import INDIVIDUAL_SAMPLE_DETAIL
from swimmable.plans.inputs_sql import PAIRING_COLUMNS, SAMPLES, VALID_RESULT

MEASUREMENT_PROFILE = """
SELECT parameter_name, count(*) AS n_rows,
    count(*) FILTER (lower(usability) = 'use') AS n_usable,
    count(*) FILTER (result_value IS NULL OR NOT isfinite(result_value)) AS n_no_result,
    count(*) FILTER (isfinite(result_value) AND result_value < 0) AS n_negative,
    count(*) FILTER (result_value = 0) AS n_zero,
    count(*) FILTER (date_sampled IS NULL) AS n_no_date,
    count(*) FILTER (date_sampled > loaded_at::DATE) AS n_future,
    count(DISTINCT station_id) AS n_stations,
    min(result_value) FILTER (isfinite(result_value)) AS min_result,
    max(result_value) FILTER (isfinite(result_value)) AS max_result
FROM measurements
GROUP BY parameter_name
"""

DUPLICATE_MEASUREMENTS = """
SELECT measurement_id,
    first_value(measurement_id) OVER (copies ORDER BY loaded_at, measurement_id) AS original_id,
    count(*) OVER copies AS group_size
FROM measurements
WHERE station_id IS NOT NULL AND parameter_name IS NOT NULL AND date_sampled IS NOT NULL
    AND NOT isnan(result_value)
WINDOW copies AS (
    PARTITION BY lower(trim(station_id, ' ')), lower(trim(parameter_name, ' ')), date_sampled,
        result_value
)
QUALIFY measurement_id != original_id
"""

STATION_REFERENCE_AUDIT = """
SELECT station_id,
    count(*) FILTER (origin = 'measurement') AS n_measurements,
    count(*) FILTER (origin = 'site') AS n_site_rows,
    count(*) FILTER (origin = 'unit') AS n_unit_rows,
    count(DISTINCT [au]) FILTER (origin = 'unit') AS n_units,
    n_measurements * n_site_rows * n_unit_rows AS n_joined,
    CASE
        WHEN n_site_rows = 0 THEN 'NO_SITE'
        WHEN n_unit_rows = 0 THEN 'NO_UNIT'
        WHEN n_site_rows > 1 OR n_unit_rows > n_units THEN 'REPEATED'
        WHEN n_units > 1 THEN 'SHARED'
        WHEN n_measurements = 0 THEN 'UNSAMPLED'
        ELSE 'OK'
    END AS finding
FROM (
    SELECT station_id, au, 'unit' AS origin FROM station_units
    UNION ALL SELECT station_id, NULL, 'site' FROM sites
    UNION ALL SELECT station_id, NULL, 'measurement' FROM measurements
)
WHERE station_id IS NOT NULL
GROUP BY station_id
"""


def _nullable_all_sql(predicate: str) -> str:
    return f"CASE WHEN bool_or(NOT {predicate}) THEN false WHEN bool_and({predicate} IS TRUE) THEN true END"


UNIT_ATTRIBUTE_CHECKS = f"""
SELECT au, count(*) AS n_rows,
    {_nullable_all_sql("(station_type = 'River/Stream')")} AS all_stream,
    {_nullable_all_sql("(station_type IN ('Lake/Reservoir', 'LAKES'))")} AS all_lake,
    {_nullable_all_sql("(orw = 'Y')")} AS all_orw,
    {_nullable_all_sql("if(isnan(ws_sqmi), NULL, ws_sqmi < 10)")} AS all_small,
    count(DISTINCT [if(station_type = 'LAKES', 'Lake/Reservoir', station_type), orw]) AS n_kinds
FROM station_units
JOIN sites USING (station_id)
GROUP BY au
"""

LINKED_UNIT_GROUPS = """
WITH RECURSIVE ties AS (
    SELECT DISTINCT station_id, au FROM station_units
    WHERE station_id IS NOT NULL AND au IS NOT NULL
), reach(au, other) AS (
    SELECT au, au FROM ties
    UNION
    SELECT reach.au, far.au
    FROM reach
    JOIN ties near ON near.au = reach.other
    JOIN ties far ON far.station_id = near.station_id
)
SELECT reach.au, min(other) AS group_au, count(DISTINCT other) AS n_units,
    count(DISTINCT station_id) AS n_stations
FROM reach
JOIN ties ON ties.au = reach.other
GROUP BY reach.au
"""

SAMPLE_ATTRITION_FUNNEL = f"""
WITH stages(stage_num, stage) AS (
    VALUES (1, 'OTHER_PARAMETER'), (2, 'NOT_USABLE'), (3, 'NO_SITE'), (4, 'NO_UNIT'),
        (5, 'OUT_OF_PERIOD'), (6, 'BAD_RESULT'), (7, 'THIN_SEASON'), (8, 'POOLED')
), fates AS (
    SELECT CASE
        WHEN lower(parameter_name) IS DISTINCT FROM 'escherichia coli' THEN 1
        WHEN lower(usability) IS DISTINCT FROM 'use' THEN 2
        WHEN (station_id IN (SELECT station_id FROM sites)) IS NOT TRUE THEN 3
        WHEN (station_id IN (SELECT station_id FROM station_units)) IS NOT TRUE THEN 4
        WHEN (date_sampled BETWEEN DATE '2018-04-01' AND DATE '2023-03-31') IS NOT TRUE THEN 5
        WHEN ({VALID_RESULT}) IS NOT TRUE THEN 6
        WHEN measurement_id NOT IN (SELECT measurement_id FROM ({INDIVIDUAL_SAMPLE_DETAIL})) THEN 7
        ELSE 8
    END AS fate
    FROM measurements
)
SELECT stage_num, stage, count(*) FILTER (fate = stage_num) AS n_measurements,
    count(*) FILTER (fate > stage_num) AS n_remaining
FROM stages
LEFT JOIN fates ON fate >= stage_num
GROUP BY ALL
"""

DISTRIBUTION_QC_SCREEN = f"""
WITH units AS (
    SELECT au, count(*) AS n_sample, count(DISTINCT collection_date) AS n_dates,
        count(DISTINCT year(collection_date)) AS n_years,
        max(month_size) / count(*) AS top_month_share
    FROM (
        SELECT *, strftime(collection_date, '%Y-%m') AS month,
            count(*) OVER (PARTITION BY au, month) AS month_size
        FROM ({SAMPLES})
    )
    WHERE au IS NOT NULL
    GROUP BY au
)
SELECT *, n_dates >= 5 AND n_years >= 2 AND top_month_share <= 0.5 AS adequate,
    CASE WHEN NOT adequate THEN au || '-E. coli' END AS pollutant_pairs,
    CASE
        WHEN n_dates < 5 THEN 'too few dates'
        WHEN top_month_share > 0.5 THEN 'bunched in one month'
        WHEN n_years < 2 THEN 'too few years'
    END AS qc_reason
FROM units
"""

QC_GATED_CYCLE = f"""
SELECT {PAIRING_COLUMNS}, method,
    CASE
        WHEN screened_out AND failed_outside THEN 'BOTH'
        WHEN screened_out THEN 'SCREEN'
        WHEN failed_outside THEN 'OUTSIDE'
        ELSE 'NONE'
    END AS excluded_by,
    CASE WHEN excluded_by = 'NONE' THEN assessment END AS published_assessment,
    CASE WHEN excluded_by != 'NONE' THEN assessment END AS withheld_assessment
FROM (
    SELECT *, au IN (SELECT au FROM ({DISTRIBUTION_QC_SCREEN}) WHERE NOT adequate) AS screened_out,
        NOT {PASSED_QUALITY_CHECK} AS failed_outside
    FROM ({ASSESS_CYCLE})
)
"""

LOAD_QC_FAILURES_CSV = """
SELECT pieces[1] AS au, pieces[2] AS pollutant, count(*) AS n_rows,
    count(*) FILTER (len(pieces) > 2) AS n_cut,
    pieces[2] IS NOT DISTINCT FROM 'E. coli' AS excludes_unit
FROM (
    SELECT string_split(nullif(nullif(pollutant_pairs, 'NA'), ''), '-') AS pieces FROM qc_failures
)
GROUP BY ALL
"""
