"""DuckDB SQL equivalents of the review jobs."""

from swimmable.plans.audit_sql import (
    quirk_pooled_detail_sql,
    quirk_verdicts_sql,
    quirk_window_detail_sql,
)
from swimmable.plans.cycle_sql import (
    ASSESS_CYCLE,
    ASSESS_CYCLE_SCREENED,
    SCREENED_SAMPLES,
)
from swimmable.plans.exceedance_sql import INDIVIDUAL_SAMPLE_DETAIL, pooled_detail_sql
from swimmable.plans.geomean_sql import GEOMETRIC_MEAN_DETAIL, window_detail_sql

ORDER_BY_UNIT = "au, collection_date, measurement_id, site_type, orw, ws_sqmi"
ORDER_BY_DATE = (
    "collection_date, au, measurement_id, site_type, orw, ws_sqmi, lag_days, roll_geo"
)


def _is_listed_sql(listings: str) -> str:
    return f"EXISTS (FROM {listings} p WHERE p.au IS NOT DISTINCT FROM v.au)"


def _na_to_null_sql(verdicts: str) -> str:
    return f"""SELECT nullif(COLUMNS(*), 'NA') AS "\\0" FROM ({verdicts})"""


def review_extract_sql(
    detail: str, verdicts: str, order_by: str, listings: str = "prior_listings"
) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {order_by}) AS row_num, *
FROM ({detail}) d
SEMI JOIN (FROM ({verdicts}) v WHERE assessment = 'FAIL' OR {_is_listed_sql(listings)}) r
    ON r.au IS NOT DISTINCT FROM d.au
"""


def _union_extracts_sql(pooled_detail: str, window_detail: str, verdicts: str) -> str:
    return f"""
SELECT 'IS' AS method, * FROM ({review_extract_sql(pooled_detail, _na_to_null_sql(verdicts), ORDER_BY_UNIT)})
UNION ALL BY NAME
SELECT 'GM' AS method, * FROM ({review_extract_sql(window_detail, _na_to_null_sql(verdicts), ORDER_BY_DATE)})
"""


def extracts_with_quirks_sql(*quirks: str) -> str:
    """Build SQL for both extracts of a cycle published with the given quirks and no cleanup."""
    detail_queries = quirk_pooled_detail_sql(*quirks), quirk_window_detail_sql(*quirks)
    return _union_extracts_sql(*detail_queries, quirk_verdicts_sql(*quirks))


REVIEW_LISTING = f"""
WITH v AS ({_na_to_null_sql(ASSESS_CYCLE)})
SELECT *, '2024 Failure' AS qc_type FROM v WHERE assessment = 'FAIL'
UNION ALL
SELECT *, 'AUs In 2022 List' FROM v WHERE {_is_listed_sql("prior_listings")}
"""

REVIEW_PUBLISHED_CYCLE = _union_extracts_sql(
    pooled_detail_sql(SCREENED_SAMPLES),
    window_detail_sql(SCREENED_SAMPLES),
    ASSESS_CYCLE_SCREENED,
)

REVIEW_EXTRACT_IS = review_extract_sql(
    INDIVIDUAL_SAMPLE_DETAIL, ASSESS_CYCLE, ORDER_BY_UNIT
)

REVIEW_EXTRACT_GM = review_extract_sql(
    GEOMETRIC_MEAN_DETAIL, ASSESS_CYCLE, ORDER_BY_DATE
)

REVIEW_SPOT_CHECK_SAMPLE = f"""
SELECT *,
    row_number() OVER (
        PARTITION BY au, season ORDER BY sha256(measurement_id::VARCHAR), measurement_id
    )::INT AS draw_num,
    count(*) OVER (PARTITION BY au, season) AS stratum_size
FROM (
    SELECT DISTINCT au, season, measurement_id, site_id, collection_date, result_value
    FROM ({REVIEW_EXTRACT_IS})
)
QUALIFY draw_num <= 10
"""
