"""DuckDB reference queries for the inputs shared by multiple jobs, using the default rules.

These queries implement the standard as literally as possible and are not optimized for speed.
They share no code with the jobs that are tested against them.
"""

PAIRING_COLUMNS = "au, season, site_type, orw"

USABLE_E_COLI = (
    "lower(usability) = 'use' AND lower(parameter_name) = 'escherichia coli'"
)
VALID_RESULT = "isfinite(result_value) AND result_value >= 0"
POSITIVE_RESULT = "isfinite(result_value) AND result_value > 0"

SEASON = "CASE WHEN month(collection_date) BETWEEN 5 AND 9 THEN 'PRIMARY' ELSE 'SECONDARY' END"

SEASON_INSTANCE = """CASE
    WHEN month(collection_date) < 5 THEN 'Secondary' || (year(collection_date) - 2017)
    WHEN month(collection_date) > 9 THEN 'Secondary' || (year(collection_date) - 2016)
    ELSE 'Primary' || (year(collection_date) - 2017)
END"""

MONTH_LABELS = """
    month(collection_date)::INT AS month_num,
    strftime(collection_date, '%b') || '-' || day(collection_date) AS month_day"""

PAIRING_LABEL = """concat_ws(
    '-', coalesce(au, 'NA'), coalesce(season, 'NA'), coalesce(site_type, 'NA'), coalesce(orw, 'NA')
)"""

SAMPLE_COLUMNS = """
    au, site_id, site_type, collection_date, parameter_name, result_value, ws_sqmi, orw,
    measurement_id, usability"""


def null_safe_equals(left: str, right: str, columns: str = PAIRING_COLUMNS) -> str:
    """Build a null-safe join condition between two relations on the given columns."""
    join_keys = columns.split(", ")
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


def extract_samples_sql(
    measurements: str = "measurements",
    sites: str = "sites",
    station_units: str = "station_units",
    cycle_year: int = 2024,
) -> str:
    return f"""
SELECT u.au, m.station_id AS site_id, s.station_type AS site_type,
    m.date_sampled AS collection_date, m.parameter_name,
    CASE WHEN NOT isnan(m.result_value) THEN m.result_value END AS result_value,
    CASE WHEN NOT isnan(u.ws_sqmi) THEN u.ws_sqmi END AS ws_sqmi,
    u.orw, m.measurement_id, m.usability
FROM {measurements} m
JOIN {sites} s ON s.station_id = m.station_id
JOIN {station_units} u ON u.station_id = m.station_id
WHERE {USABLE_E_COLI}
    AND m.date_sampled BETWEEN DATE '{cycle_year - 6}-04-01' AND DATE '{cycle_year - 1}-03-31'
"""


def assessable_samples_sql(samples_sql: str) -> str:
    return f"""
SELECT * REPLACE (if(site_type = 'LAKES', 'Lake/Reservoir', site_type) AS site_type),
    {SEASON} AS season
FROM ({samples_sql})
WHERE collection_date IS NOT NULL AND {VALID_RESULT}
"""


EXTRACTED_SAMPLES = extract_samples_sql()
SAMPLES = assessable_samples_sql(EXTRACTED_SAMPLES)
