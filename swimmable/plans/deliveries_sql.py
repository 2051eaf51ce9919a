"""DuckDB SQL equivalents of the lab delivery jobs."""

from swimmable.plans.cycle_sql import ASSESS_CYCLE, verdicts
from swimmable.plans.inputs_sql import (
    PAIRING_COLUMNS,
    assessable_samples_sql,
    extract_samples_sql,
)

CHECKED_DELIVERIES = r"""
SELECT *,
    CASE
        WHEN starts_with(trim(date_text, ' '), '0000') THEN NULL
        WHEN regexp_full_match(date_text, ' *[0-9]{8} *')
            THEN try_strptime(trim(date_text), '%Y%m%d')::DATE
        WHEN regexp_full_match(date_text, ' *[0-9]{4}((-[0-9]{1,2}){2}|(/[0-9]{1,2}){2}) *')
            THEN try_cast(replace(trim(date_text), '/', '-') AS DATE)
    END AS date_sampled,
    CASE WHEN regexp_full_match(result_text, ' *[0-9]+(\.[0-9]+)? *')
        THEN try_cast(trim(result_text) AS DOUBLE)
    END AS result_value,
    CASE
        WHEN change_kind IS NULL OR change_kind NOT IN ('UPSERT', 'DELETE') THEN 'BAD_KIND'
        WHEN measurement_id IS NULL THEN 'NO_ID'
        WHEN change_kind = 'DELETE' THEN 'OK'
        WHEN NOT EXISTS (FROM sites s WHERE s.station_id = d.station_id) THEN 'UNKNOWN_STATION'
        WHEN date_sampled IS NULL THEN 'BAD_DATE'
        WHEN regexp_matches(result_text, '^ *[<>]') THEN 'CENSORED'
        WHEN result_value IS NULL THEN 'BAD_RESULT'
        ELSE 'OK'
    END AS status
FROM (SELECT *, count(*) AS n_copies FROM lab_deliveries GROUP BY ALL) d
"""

NET_CHANGES = f"""
SELECT *, count(*) OVER (PARTITION BY measurement_id) AS n_changes
FROM ({CHECKED_DELIVERIES})
WHERE status = 'OK'
QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY sent_at DESC, delivery_id DESC) = 1
"""

VALIDATE_LAB_DELIVERIES = f"""
SELECT delivery_id, measurement_id, change_kind, date_sampled, result_value, status, n_copies
FROM ({CHECKED_DELIVERIES})
"""

_MEASUREMENT_COLUMNS = (
    "measurement_id, station_id, date_sampled, parameter_name, result_value, usability"
)

MERGE_LAB_DELIVERIES = f"""
WITH changes AS ({NET_CHANGES})
SELECT {_MEASUREMENT_COLUMNS}, 'KEPT' AS origin, NULL::BIGINT AS delivery_id
FROM measurements
ANTI JOIN changes USING (measurement_id)
UNION ALL
SELECT {_MEASUREMENT_COLUMNS},
    if(measurement_id IN (SELECT measurement_id FROM measurements), 'UPDATED', 'INSERTED'),
    delivery_id
FROM changes
WHERE change_kind = 'UPSERT'
"""

REASSESS_CHANGED_UNITS = f"""
SELECT {PAIRING_COLUMNS}, method,
    max(assessment) FILTER (NOT merged) AS old_assessment,
    max(assessment) FILTER (merged) AS new_assessment,
    CASE
        WHEN old_assessment IS NULL THEN 'ADDED'
        WHEN new_assessment IS NULL THEN 'REMOVED'
        WHEN old_assessment != new_assessment THEN 'CHANGED'
        ELSE 'SAME'
    END AS outcome
FROM (
    SELECT *, false AS merged FROM ({ASSESS_CYCLE})
    UNION ALL
    SELECT *, true FROM ({verdicts(assessable_samples_sql(extract_samples_sql(f"({MERGE_LAB_DELIVERIES})")))})
)
GROUP BY {PAIRING_COLUMNS}, method
"""

# Tag stations and units with the snapshot number (``state``) so each snapshot is assessed independently.
VERDICT_HISTORY = f"""
WITH states AS (
    SELECT batch, row_number() OVER in_order AS state, lead(batch) OVER in_order AS next_batch
    FROM (SELECT date_trunc('month', sent_at)::DATE AS batch FROM lab_deliveries UNION SELECT NULL)
    WINDOW in_order AS (ORDER BY batch NULLS FIRST)
), changes AS (
    FROM ({CHECKED_DELIVERIES}) JOIN states ON date_trunc('month', sent_at) <= batch
    WHERE status = 'OK'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, measurement_id ORDER BY sent_at DESC, delivery_id DESC
    )
), state_measurements AS (
    SELECT * REPLACE (state || ':' || station_id AS station_id)
    FROM (
        SELECT state, {_MEASUREMENT_COLUMNS}
        FROM (FROM measurements, states) ANTI JOIN changes USING (state, measurement_id)
        UNION ALL
        SELECT state, {_MEASUREMENT_COLUMNS} FROM changes WHERE change_kind = 'UPSERT'
    )
), state_sites AS (
    SELECT state || ':' || station_id AS station_id, station_type FROM sites, states
), state_ties AS (
    SELECT state || ':' || station_id AS station_id, {{'state': state, 'unit': au}} AS au,
        ws_sqmi, orw
    FROM station_units, states
), judged AS (
    SELECT au.unit AS unit, season, site_type, orw, method, assessment, states.*,
        state - row_number() OVER (
            PARTITION BY au.unit, season, site_type, orw, method, assessment ORDER BY state
        ) AS run
    FROM ({verdicts(assessable_samples_sql(extract_samples_sql("state_measurements", "state_sites", "state_ties")))})
    JOIN states ON state = au.state
)
SELECT unit AS au, season, site_type, orw, method,
    row_number() OVER (
        PARTITION BY unit, season, site_type, orw, method ORDER BY min(state)
    )::INT AS version_num,
    assessment, first(batch ORDER BY state) AS valid_from,
    last(next_batch ORDER BY state) AS valid_to
FROM judged
GROUP BY unit, season, site_type, orw, method, assessment, run
"""

HOLD_TIME_DAYS = r"""
SELECT lab_code, count(*) AS n_deliveries, count(held) AS n_readable, avg(held) AS mean_days,
    max(held) AS max_days
FROM (
    SELECT DISTINCT delivery_id, lab_code, try_cast(
        regexp_extract(hold_time, '^ *([0-9]+(\.[0-9]+)?)( *secs)? *$', 1) AS DOUBLE
    ) / 86400 AS held
    FROM lab_deliveries
)
GROUP BY lab_code
"""
