"""DuckDB SQL equivalents of the jobs that audit the original ("as written") rules."""

from collections.abc import Collection

from swimmable.plans.cycle_sql import ASSESS_CYCLE
from swimmable.plans.exceedance_sql import classified_samples_sql, with_instances_sql
from swimmable.plans.geomean_sql import THIRTY_DAY_WINDOW, geomean
from swimmable.plans.inputs_sql import (
    EXTRACTED_SAMPLES,
    MONTH_LABELS,
    PAIRING_COLUMNS,
    PAIRING_LABEL,
    SAMPLE_COLUMNS,
    SEASON,
    VALID_RESULT,
    null_safe_equals,
)

_SAMPLES = f"""
SELECT *, CASE WHEN strftime(collection_date, '%m-%d') != '02-29' THEN {SEASON} END AS season
FROM ({EXTRACTED_SAMPLES})
"""

INDIVIDUAL_SAMPLE_AS_WRITTEN = f"""
WITH pooled AS (
    SELECT *, result_value > if(season IN ('PRIMARY', 'SECONDARY'), criterion, NULL) AS exceeds
    FROM ({classified_samples_sql(with_instances_sql(_SAMPLES))})
    QUALIFY max(instance_size) OVER (PARTITION BY au, season_instance) >= 8
)
SELECT {PAIRING_COLUMNS}, count(*) AS n_sample,
    CASE WHEN count(exceeds) = count(*) THEN count(*) FILTER (exceeds) END AS n_exceed,
    n_exceed / n_sample AS exceed_rate, if(exceed_rate >= 0.25, 'FAIL', 'ATTAIN') AS assessment
FROM pooled
GROUP BY {PAIRING_COLUMNS}
"""


def _rolling_means_sql(samples_sql: str, lake_label: str) -> str:
    return f"""
WITH sequenced AS (
    SELECT *, row_number() OVER in_order AS sample_num,
        (collection_date - lag(collection_date, 4) OVER in_order)::INT AS lag_days,
        lag_days <= 30 AS dense
    FROM ({samples_sql})
    WHERE site_type = '{lake_label}' OR orw = 'Y'
    WINDOW in_order AS (
        PARTITION BY {PAIRING_COLUMNS} ORDER BY collection_date, measurement_id, ws_sqmi NULLS LAST
    )
), sized AS (
    SELECT *, count(*) OVER ({THIRTY_DAY_WINDOW}) AS width
    FROM (FROM sequenced QUALIFY bool_or(dense) OVER (PARTITION BY {PAIRING_COLUMNS}))
), rolled AS (
    SELECT *, CASE WHEN sample_num >= width THEN {geomean("OVER last_rows")} END AS geomean
    FROM sized
    WINDOW last_rows AS (
        PARTITION BY {PAIRING_COLUMNS} ORDER BY sample_num ROWS BETWEEN width - 1 PRECEDING AND CURRENT ROW
    )
)
"""


_ROLLING_MEANS = _rolling_means_sql(_SAMPLES, "LAKES")

GEOMETRIC_MEAN_DETAIL_AS_WRITTEN = f"""{_ROLLING_MEANS}
SELECT {SAMPLE_COLUMNS}, {MONTH_LABELS}, season, {PAIRING_LABEL} AS pairing, sample_num, lag_days,
    CASE WHEN dense THEN width END AS width, CASE WHEN dense THEN geomean END AS roll_geo
FROM rolled
"""

GEOMETRIC_MEAN_AS_WRITTEN = f"""{_ROLLING_MEANS}
SELECT {PAIRING_COLUMNS}, count(*) AS n_dense, count(geomean) AS n_means, max(geomean) AS max_geomean,
    CASE WHEN season = 'PRIMARY' AND n_means > 0
        THEN if(round(max_geomean, 9) >= 126, 'FAIL', 'ATTAIN')
    END AS assessment
FROM rolled
WHERE dense
GROUP BY {PAIRING_COLUMNS}
"""

ASSESS_CYCLE_AS_WRITTEN = f"""
SELECT {PAIRING_COLUMNS}, assessment, 'IS' AS method FROM ({INDIVIDUAL_SAMPLE_AS_WRITTEN})
UNION ALL
SELECT {PAIRING_COLUMNS}, assessment, 'GM' AS method FROM ({GEOMETRIC_MEAN_AS_WRITTEN})
WHERE assessment IS NOT NULL
"""

RULE_PROFILE_DIFFERENCES = f"""
SELECT au, method,
    coalesce(max(assessment) FILTER (NOT is_corrected), 'NONE') AS as_written,
    coalesce(max(assessment) FILTER (is_corrected), 'NONE') AS corrected
FROM (
    SELECT *, false AS is_corrected FROM ({ASSESS_CYCLE_AS_WRITTEN})
    UNION ALL
    SELECT *, true FROM ({ASSESS_CYCLE})
)
WHERE assessment IN ('ATTAIN', 'FAIL')
GROUP BY au, method
HAVING as_written != corrected
"""

QUIRKS = (
    "WATERSHED",
    "WINTER",
    "LAKE_LABEL",
    "WINDOW",
    "LEAP_DAY",
    "MISSING",
    "UNIT_MINIMUM",
)


def _lake_label(quirks: Collection[str]) -> str:
    return "LAKES" if "LAKE_LABEL" in quirks else "Lake/Reservoir"


def _quirk_samples_sql(quirks: Collection[str]) -> str:
    has_season = (
        "strftime(collection_date, '%m-%d') != '02-29'"
        if "LEAP_DAY" in quirks
        else "true"
    )
    return f"""
SELECT * REPLACE (if(site_type = 'LAKES', '{_lake_label(quirks)}', site_type) AS site_type),
    CASE WHEN {has_season} THEN {SEASON} END AS season
FROM ({EXTRACTED_SAMPLES})
WHERE {"true" if "MISSING" in quirks else VALID_RESULT}
"""


def _quirk_pooled_samples_sql(quirks: Collection[str]) -> str:
    has_limit = (
        "season != 'SECONDARY_WS'" if "WATERSHED" in quirks else "season IS NOT NULL"
    )
    partition_columns = "au" if "UNIT_MINIMUM" in quirks else PAIRING_COLUMNS
    return f"""
SELECT *, result_value > if({has_limit}, criterion, NULL) AS exceeds
FROM ({classified_samples_sql(with_instances_sql(_quirk_samples_sql(quirks)))})
QUALIFY max(instance_size) OVER (PARTITION BY {partition_columns}, season_instance) >= 8
"""


def quirk_pooled_detail_sql(*quirks: str) -> str:
    """Return SQL for the samples pooled by the individual-sample method, with ``quirks`` enabled."""
    return f"""
SELECT {SAMPLE_COLUMNS}, season_instance, {MONTH_LABELS}, season, {PAIRING_LABEL} AS pairing
FROM ({_quirk_pooled_samples_sql(quirks)})
"""


def quirk_window_detail_sql(*quirks: str) -> str:
    """Return SQL for samples and means of pairings that have a valid window, with ``quirks`` enabled."""
    mean_expr = "geomean" if "WINDOW" in quirks else geomean("OVER recent")
    return f"""{_rolling_means_sql(_quirk_samples_sql(quirks), _lake_label(quirks))}
SELECT {SAMPLE_COLUMNS}, {MONTH_LABELS}, season, {PAIRING_LABEL} AS pairing, lag_days,
    CASE WHEN dense THEN {mean_expr} END AS roll_geo
FROM rolled
WINDOW recent AS (PARTITION BY {PAIRING_COLUMNS} {THIRTY_DAY_WINDOW})
"""


def quirk_verdicts_sql(*quirks: str) -> str:
    """Return SQL for the cycle's verdicts, with ``quirks`` enabled."""
    null_rate_verdict = "ATTAIN" if "MISSING" in quirks else "UNASSESSED"
    has_limit = "season = 'PRIMARY'" if "WINTER" in quirks else "season IS NOT NULL"
    return f"""
SELECT {PAIRING_COLUMNS},
    CASE
        WHEN count(exceeds) < count(*) THEN '{null_rate_verdict}'
        WHEN 4 * count(*) FILTER (exceeds) >= count(*) THEN 'FAIL'
        ELSE 'ATTAIN'
    END AS assessment,
    'IS' AS method
FROM ({_quirk_pooled_samples_sql(quirks)})
GROUP BY {PAIRING_COLUMNS}
UNION ALL
SELECT {PAIRING_COLUMNS},
    if(round(max(roll_geo), 9) >= if(season = 'PRIMARY', 126, 630), 'FAIL', 'ATTAIN'), 'GM'
FROM ({quirk_window_detail_sql(*quirks)})
WHERE roll_geo IS NOT NULL AND {has_limit}
GROUP BY {PAIRING_COLUMNS}
"""


def _verdict_diff_sql(scenario: str, *quirks: str) -> str:
    join_keys = f"{PAIRING_COLUMNS}, method"
    coalesced_keys = ", ".join(
        f"coalesce(c.{key}, q.{key}) AS {key}" for key in join_keys.split(", ")
    )
    return f"""
SELECT '{scenario}' AS quirk, {coalesced_keys}, c.assessment AS corrected, q.assessment AS with_quirk
FROM standard c
FULL JOIN ({quirk_verdicts_sql(*quirks)}) q ON {null_safe_equals("c", "q", join_keys)}
WHERE c.assessment IS DISTINCT FROM q.assessment
"""


QUIRK_ATTRIBUTION = f"WITH standard AS ({ASSESS_CYCLE})" + "UNION ALL".join(
    [
        *(_verdict_diff_sql(quirk, quirk) for quirk in QUIRKS),
        _verdict_diff_sql("ALL", *QUIRKS),
    ]
)
