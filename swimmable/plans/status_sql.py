"""DuckDB SQL equivalents of the unit status reports."""

from swimmable.plans.cycle_sql import ASSESS_CYCLE, verdicts
from swimmable.plans.exceedance_sql import (
    CLASSIFIED_SAMPLES,
    INDIVIDUAL_SAMPLE_ASSESSMENT,
    exceedance_rates_sql,
)
from swimmable.plans.inputs_sql import (
    PAIRING_COLUMNS,
    assessable_samples_sql,
    extract_samples_sql,
    null_safe_equals,
)

_UNITS = "SELECT DISTINCT au FROM station_units WHERE au IS NOT NULL"

# FAIL sorts after ATTAIN, so max() over these verdicts returns the worst.
_ASSESSED_VERDICTS = f"SELECT * FROM ({ASSESS_CYCLE}) WHERE assessment != 'UNASSESSED'"

UNIT_STATUS = f"""
WITH decided AS (
    SELECT *, count(DISTINCT assessment) OVER (PARTITION BY {PAIRING_COLUMNS}) = 2 AS disagree
    FROM ({_ASSESSED_VERDICTS})
)
SELECT au,
    coalesce(max(assessment) FILTER (method = 'IS'), 'NONE') AS is_status,
    coalesce(max(assessment) FILTER (method = 'GM'), 'NONE') AS gm_status,
    coalesce(max(assessment), 'NONE') AS status,
    coalesce(bool_or(disagree), false) AS methods_disagree,
    coalesce(
        string_agg(DISTINCT season, ',' ORDER BY season) FILTER (assessment = 'FAIL'), ''
    ) AS failing_seasons
FROM ({_UNITS})
LEFT JOIN decided USING (au)
GROUP BY au
"""

BASIN_ATTAINMENT_ROLLUP = f"""
WITH placed AS (
    SELECT status, regexp_matches(au, '^WB_[0-9]{{8}}_') AS coded,
        if(coded, au[4:5], 'unknown') AS region_code, if(coded, au[4:11], 'unknown') AS basin_code
    FROM ({UNIT_STATUS})
)
SELECT
    CASE grouping(region_code, basin_code)
        WHEN 0 THEN 'BASIN' WHEN 1 THEN 'REGION' ELSE 'ALL'
    END AS grain,
    region_code, basin_code, count(*) AS n_units, count(*) FILTER (status = 'FAIL') AS n_fail,
    count(*) FILTER (status = 'ATTAIN') AS n_attain,
    count(*) FILTER (status = 'NONE') AS n_unassessed,
    n_fail / nullif(n_fail + n_attain, 0) AS fail_share
FROM placed
GROUP BY ROLLUP (region_code, basin_code)
"""

DATA_GAP_LIST = f"""
SELECT u.au, u.season, count(s.au) AS n_sample, coalesce(max(instance_size), 0) AS best_count,
    CASE WHEN n_sample = 0 THEN 'NO_SAMPLES' WHEN best_count < 8 THEN 'TOO_FEW' ELSE 'NO_CRITERION'
    END AS reason
FROM (SELECT au, unnest(['PRIMARY', 'SECONDARY']) AS season FROM ({_UNITS})) u
ANTI JOIN ({_ASSESSED_VERDICTS}) v ON v.au = u.au AND (v.season = 'SECONDARY') = (u.season = 'SECONDARY')
LEFT JOIN ({CLASSIFIED_SAMPLES}) s
    ON s.au = u.au AND (s.season = 'SECONDARY') = (u.season = 'SECONDARY')
GROUP BY u.au, u.season
"""

UPDATE_LISTING_REGISTER = f"""
WITH listed AS (
    SELECT au, min(first_listed) AS since, true AS was_listed FROM prior_listings GROUP BY au
), results AS (
    SELECT au, count(*) FILTER (assessment = 'FAIL') AS fails,
        count(*) FILTER (assessment = 'ATTAIN') AS attains
    FROM ({ASSESS_CYCLE})
    GROUP BY au
)
SELECT au,
    CASE
        WHEN was_listed IS NULL THEN 'NEW'
        WHEN fails > 0 THEN 'RETAINED'
        WHEN attains > 0 THEN 'DELIST_CANDIDATE'
        ELSE 'CARRIED'
    END AS status,
    if(was_listed, since, 2024) AS first_listed,
    coalesce(fails, 0) AS n_fail, coalesce(attains, 0) AS n_attain
FROM listed
FULL JOIN results USING (au)
WHERE au IS NOT NULL AND (was_listed OR fails > 0)
"""

CYCLE_VERDICT_CHANGES = f"""
SELECT {PAIRING_COLUMNS},
    max(exceed_rate) FILTER (earlier) AS previous_rate,
    max(assessment) FILTER (earlier) AS previous_assessment,
    max(exceed_rate) FILTER (NOT earlier) AS current_rate,
    max(assessment) FILTER (NOT earlier) AS current_assessment,
    CASE
        WHEN previous_assessment IS NULL THEN 'NEW'
        WHEN current_assessment IS NULL THEN 'LAPSED'
        WHEN previous_assessment = 'ATTAIN' AND current_assessment = 'FAIL' THEN 'DEGRADED'
        WHEN previous_assessment = 'FAIL' AND current_assessment = 'ATTAIN' THEN 'IMPROVED'
        ELSE 'SAME'
    END AS outcome
FROM (
    SELECT *, true AS earlier FROM ({exceedance_rates_sql(assessable_samples_sql(extract_samples_sql(cycle_year=2022)))})
    UNION ALL
    SELECT *, false FROM ({INDIVIDUAL_SAMPLE_ASSESSMENT})
)
WHERE assessment != 'UNASSESSED'
GROUP BY {PAIRING_COLUMNS}
"""

_PRE_CUTOFF_MEASUREMENTS = (
    "(FROM measurements WHERE loaded_at < TIMESTAMP '2023-05-01')"
)

LATE_DATA_VERDICT_CHANGES = f"""
SELECT f.au, f.season, f.site_type, f.orw, f.method, c.assessment AS cutoff_assessment,
    f.assessment AS final_assessment, c.assessment IS DISTINCT FROM f.assessment AS differs
FROM ({ASSESS_CYCLE}) f
LEFT JOIN ({verdicts(assessable_samples_sql(extract_samples_sql(_PRE_CUTOFF_MEASUREMENTS)))}) c
    ON {null_safe_equals("f", "c")} AND f.method = c.method
"""
