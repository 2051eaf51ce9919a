"""DuckDB reference SQL for the final results of the activity streams."""

from swimmable.plans.inputs_sql import USABLE_E_COLI

STREAM_WEEKLY_LOAD_MONITOR = f"""
SELECT date_trunc('week', loaded_at)::DATE AS week_start, upper(station_id[1:3]) AS agency,
    count(*) AS n_rows, count(*) FILTER ({USABLE_E_COLI}) AS n_usable,
    count(*) FILTER (loaded_at::DATE - date_sampled > 30) AS n_late,
    count(*) FILTER (date_sampled IS NULL) AS n_undated
FROM measurements
GROUP BY ALL
"""

STREAM_SAMPLING_CAMPAIGNS = f"""
WITH days AS (
    SELECT station_id, date_sampled, count(*) AS n_sample,
        date_sampled - lag(date_sampled) OVER (PARTITION BY station_id ORDER BY date_sampled) AS gap
    FROM measurements
    WHERE {USABLE_E_COLI} AND station_id IS NOT NULL AND date_sampled IS NOT NULL
    GROUP BY station_id, date_sampled
), started AS (
    SELECT *, max(date_sampled) FILTER (gap IS NULL OR gap > 30) OVER (
        PARTITION BY station_id ORDER BY date_sampled
    ) AS start_date
    FROM days
)
SELECT station_id, start_date, max(date_sampled) AS end_date, sum(n_sample)::BIGINT AS n_sample
FROM started
GROUP BY ALL
"""
