"""DuckDB SQL equivalents of the archive jobs."""

from swimmable.plans.cycle_sql import ASSESS_CYCLE

ASSESS_ARCHIVED_CYCLE = ASSESS_CYCLE

PUBLISH_MEASUREMENTS_BY_YEAR = """
SELECT coalesce(nullif(lower(trim(parameter_name, ' ')), ''), 'unknown') AS analyte,
    coalesce(year(date_sampled), -1)::INT AS sample_year, count(*) AS n_rows,
    count(DISTINCT station_id) AS n_stations, min(measurement_id) AS min_id,
    max(measurement_id) AS max_id, coalesce(sum(length(remark)), 0)::BIGINT AS remark_chars
FROM measurements
GROUP BY ALL
"""
