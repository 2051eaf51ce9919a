"""DuckDB SQL equivalents of the assessment cycle jobs."""

from swimmable.plans.exceedance_sql import (
    INDIVIDUAL_SAMPLE_ASSESSMENT,
    exceedance_rates_sql,
)
from swimmable.plans.geomean_sql import geomean_assessment_sql
from swimmable.plans.inputs_sql import (
    EXTRACTED_SAMPLES,
    PAIRING_COLUMNS,
    PAIRING_LABEL,
    SAMPLES,
    SEASON_INSTANCE,
    assessable_samples_sql,
    extract_samples_sql,
)


def verdicts(samples_sql: str, instance_expr: str = SEASON_INSTANCE) -> str:
    return f"""
WITH samples AS ({samples_sql})
SELECT {PAIRING_COLUMNS}, assessment, 'IS' AS method FROM ({exceedance_rates_sql("FROM samples", instance_expr)})
UNION ALL
SELECT {PAIRING_COLUMNS}, assessment, 'GM' AS method FROM ({geomean_assessment_sql("FROM samples")})
"""


PASSED_QUALITY_CHECK = """NOT EXISTS (
    FROM qc_failures
    WHERE split_part(pollutant_pairs, '-', 1) = au
        AND split_part(pollutant_pairs, '-', 2) = 'E. coli'
)"""

EXTRACT_CYCLE_SAMPLES = EXTRACTED_SAMPLES

ASSESS_CYCLE = verdicts(SAMPLES)

RECODE_SITE_TYPES = """
SELECT *, coalesce(site_type IN ('River/Stream', 'Lake/Reservoir'), false) AS is_standard
FROM (
    SELECT station_id, station_type, coalesce(a.site_type, station_type) AS site_type
    FROM sites
    LEFT JOIN site_type_aliases a ON a.alias_text = station_type
)
"""

_SCREENED_EXTRACT = extract_samples_sql(
    sites=f"(SELECT station_id, site_type AS station_type FROM ({RECODE_SITE_TYPES}))",
    station_units=f"(FROM station_units WHERE {PASSED_QUALITY_CHECK})",
)

SCREENED_SAMPLES = assessable_samples_sql(_SCREENED_EXTRACT)

ASSESS_CYCLE_SCREENED = verdicts(SCREENED_SAMPLES)

BACKFILL_CYCLES = " UNION ALL ".join(
    f"SELECT {year} AS cycle_year, * FROM ({verdicts(assessable_samples_sql(extract_samples_sql(cycle_year=year)))})"
    for year in (2020, 2022, 2024)
)

EXPORT_IS_SUMMARY_CSV = f"""
SELECT {PAIRING_LABEL} AS pairing, n_sample, n_exceed, exceed_rate, assessment
FROM ({INDIVIDUAL_SAMPLE_ASSESSMENT})
"""
