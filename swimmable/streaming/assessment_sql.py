"""DuckDB reference SQL for the final results of the assessment streams."""

from swimmable.plans.exceedance_sql import (
    INDIVIDUAL_SAMPLE_ASSESSMENT,
    SAMPLE_LIMIT,
    WATERSHED_SEASON,
)
from swimmable.plans.geomean_sql import GEOMETRIC_MEAN_WINDOWS
from swimmable.plans.inputs_sql import USABLE_E_COLI, assessable_samples_sql

_ALL_DATE_SAMPLES = f"""
SELECT *, station_type AS site_type, date_sampled AS collection_date
FROM measurements
JOIN sites USING (station_id)
JOIN station_units USING (station_id)
WHERE {USABLE_E_COLI}
"""

STREAM_EXCEEDANCE_ALERTS = f"""
SELECT measurement_id, au, station_id, date_sampled, result_value,
    min({SAMPLE_LIMIT})::DOUBLE AS criterion
FROM (SELECT * REPLACE ({WATERSHED_SEASON} AS season) FROM ({assessable_samples_sql(_ALL_DATE_SAMPLES)}))
WHERE result_value > {SAMPLE_LIMIT}
GROUP BY ALL
"""

STREAM_INDIVIDUAL_SAMPLE_ASSESSMENT = INDIVIDUAL_SAMPLE_ASSESSMENT

STREAM_GEOMETRIC_MEAN_WINDOWS = GEOMETRIC_MEAN_WINDOWS
