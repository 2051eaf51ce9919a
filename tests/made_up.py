"""Builders for small synthetic test tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from swimmable.labels import STREAM
from swimmable.sources import tables

E_COLI = "Escherichia coli"
FIRST_OF_MAY = date(2021, 5, 1)

SCHEMAS = {
    table.name: table.schema
    for table in (
        tables.FULL_MEASUREMENTS,
        tables.SITES,
        tables.STATION_UNITS,
        tables.LAB_DELIVERIES,
        tables.LEGACY_SAMPLES,
        tables.QC_FAILURES_WITH_REASON,
        tables.DATED_PRIOR_LISTINGS,
        tables.LEGACY_LISTINGS,
        tables.SITE_TYPE_ALIASES,
        tables.DRAFT_CRITERIA,
    )
}

SAMPLE_SCHEMA = (
    "au string, site_id string, site_type string, collection_date date, parameter_name string,"
    " result_value double, ws_sqmi double, orw string, measurement_id bigint, usability string"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from sequences in column order or dicts (missing keys become null)."""
    columns = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **rows: Iterable[Sequence | dict]) -> str:
    """Write each source table to ``folder`` as Parquet; unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def make_sample_series(
    values: Sequence[float | None],
    days: Sequence[int] | None = None,
    start: date = FIRST_OF_MAY,
    **overrides: object,
) -> list[dict]:
    """Build one sample per value, by default ten days apart on a large non-ORW stream."""
    days = range(0, 10 * len(values), 10) if days is None else days
    defaults = {
        "au": "A",
        "site_id": "S1",
        "site_type": STREAM,
        "ws_sqmi": 50.0,
        "orw": "N",
    }
    return [
        defaults
        | overrides
        | {"collection_date": start + timedelta(day), "result_value": value}
        for day, value in zip(days, values, strict=True)
    ]


def make_samples_df(spark: SparkSession, samples: Sequence[dict]) -> DataFrame:
    """Build a DataFrame of extracted samples from ``make_sample_series`` rows, with sequential IDs."""
    rows = [
        sample | {"measurement_id": row_id}
        for row_id, sample in enumerate(samples, start=1)
    ]
    return make_df(spark, SAMPLE_SCHEMA, rows)


def make_measurement(
    row_id: int, station: str | None, day: date | None, value: float, **overrides
) -> dict:
    """Build a usable E. coli measurement row, then apply ``overrides``."""
    return {
        "measurement_id": row_id,
        "station_id": station,
        "date_sampled": day,
        "parameter_name": E_COLI,
        "result_value": value,
        "usability": "USE",
        "loaded_at": datetime(2023, 1, 2),
    } | overrides


def make_daily_measurements(
    first_id: int, station: str, values: Sequence[float], start=FIRST_OF_MAY
) -> list[dict]:
    """Build measurement rows for one station on consecutive days."""
    return [
        make_measurement(first_id + offset, station, start + timedelta(offset), value)
        for offset, value in enumerate(values)
    ]


def make_delivery(
    row_id: int, measurement_id: int | None, hour: int = 0, **overrides
) -> dict:
    """Build a valid upsert delivery sent ``hour`` hours into April 2024, then apply ``overrides``."""
    return {
        "delivery_id": row_id,
        "sent_at": datetime(2024, 4, 1) + timedelta(hours=hour),
        "lab_code": "LAB_A",
        "change_kind": "UPSERT",
        "measurement_id": measurement_id,
        "station_id": "S1",
        "date_text": "2021-05-01",
        "parameter_name": E_COLI,
        "result_text": "10",
        "usability": "USE",
    } | overrides
