"""DuckDB reference SQL for the final state of the change feed."""

from swimmable.plans.deliveries_sql import NET_CHANGES

STREAM_DELIVERY_UPSERTS = f"""
SELECT measurement_id, delivery_id, change_kind = 'DELETE' AS is_deleted,
    if(is_deleted, NULL, station_id) AS station_id,
    if(is_deleted, NULL, date_sampled) AS date_sampled,
    if(is_deleted, NULL, parameter_name) AS parameter_name,
    if(is_deleted, NULL, result_value) AS result_value,
    if(is_deleted, NULL, usability) AS usability, n_changes
FROM ({NET_CHANGES})
"""
