"""DuckDB reference queries for the jobs that read the legacy flat sample table."""

from swimmable.plans.cycle_sql import PASSED_QUALITY_CHECK, verdicts
from swimmable.plans.exceedance_sql import pooled_detail_sql
from swimmable.plans.geomean_sql import window_detail_sql
from swimmable.plans.inputs_sql import SEASON_INSTANCE, assessable_samples_sql
from swimmable.plans.review_sql import ORDER_BY_DATE, ORDER_BY_UNIT, review_extract_sql

_TYPED_SAMPLES = r"""
SELECT au, site_id,
    CASE WHEN mark = second_mark AND year != '0000'
        THEN try_cast(concat_ws('-', year, month, day) AS DATE)
    END AS collection_date,
    regexp_replace(parameter_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS parameter_name,
    CASE WHEN NOT isnan(result_value) THEN result_value END AS result_value,
    site_type, orw, CASE WHEN NOT isnan(ws_sqmi) THEN ws_sqmi END AS ws_sqmi
FROM (
    SELECT #1 AS au, #7 AS orw, site_id, parameter_name, result_value, site_type, ws_sqmi,
        unnest(regexp_extract(
            #3, '^ *([0-9]{1,2})([-/.])([0-9]{1,2})([-/.])([0-9]{4}) *$',
            ['month', 'mark', 'day', 'second_mark', 'year']
        ))
    FROM legacy_samples
)
"""

CLEAN_LEGACY_SAMPLES = f"SELECT * FROM ({_TYPED_SAMPLES}) WHERE {PASSED_QUALITY_CHECK}"

_LEGACY_SEASON_INSTANCE = f"""CASE
    WHEN collection_date BETWEEN DATE '2018-04-01' AND DATE '2023-03-31' THEN {SEASON_INSTANCE}
END"""

ASSESS_LEGACY_CYCLE = verdicts(
    assessable_samples_sql(CLEAN_LEGACY_SAMPLES), _LEGACY_SEASON_INSTANCE
)

_SAMPLES_WITH_IDS = f"""
SELECT *, NULL AS usability, row_number() OVER (
    ORDER BY result_value, site_id NULLS FIRST, site_type NULLS FIRST, orw NULLS FIRST,
        ws_sqmi NULLS FIRST, parameter_name NULLS FIRST
) AS measurement_id
FROM ({assessable_samples_sql(CLEAN_LEGACY_SAMPLES)})
"""


def _legacy_extract_sql(detail_sql: str, order_by: str) -> str:
    extract_sql = review_extract_sql(
        detail_sql, ASSESS_LEGACY_CYCLE, order_by, "legacy_listings"
    )
    return f"SELECT * EXCLUDE (measurement_id, usability) FROM ({extract_sql})"


LEGACY_REVIEW_EXTRACT_IS = _legacy_extract_sql(
    pooled_detail_sql(_SAMPLES_WITH_IDS, _LEGACY_SEASON_INSTANCE), ORDER_BY_UNIT
)

LEGACY_REVIEW_EXTRACT_GM = _legacy_extract_sql(
    window_detail_sql(_SAMPLES_WITH_IDS), ORDER_BY_DATE
)

RECONCILE_LEGACY_SAMPLES = f"""
WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY legacy, station_id, day, result_value) AS turn
    FROM (
        SELECT true AS legacy, site_id AS station_id, collection_date AS day, result_value
        FROM ({_TYPED_SAMPLES})
        UNION ALL
        SELECT false, station_id, date_sampled, result_value
        FROM measurements
        WHERE lower(parameter_name) = 'escherichia coli'
    )
    WHERE station_id IS NOT NULL AND isfinite(result_value)
        AND day BETWEEN DATE '2016-04-01' AND DATE '2021-03-31'
), first_pass AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, day, result_value, turn) = 2 AS matched
    FROM kept
), leftovers AS (
    SELECT *, row_number() OVER (PARTITION BY legacy, station_id, day, matched) AS second_turn
    FROM first_pass
), second_pass AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, day, matched, second_turn) = 2 AS paired
    FROM leftovers
)
SELECT station_id,
    count(*) FILTER (legacy AND matched) AS n_matched,
    count(*) FILTER (legacy AND paired AND NOT matched) AS n_revised,
    count(*) FILTER (legacy AND NOT paired) AS n_legacy_only,
    count(*) FILTER (NOT legacy AND NOT paired) AS n_current_only
FROM second_pass
GROUP BY station_id
"""
