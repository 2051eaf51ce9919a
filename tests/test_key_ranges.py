"""Keyed table lookups prune files by key range."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from swimmable.labels import LAKE
from swimmable.sources import key_ranges
from swimmable.sources.folders import Folder
from swimmable.sources.stored import KeyedTable, NumberedParts
from swimmable.streaming.activity import SamplingCampaigns
from swimmable.streaming.assessment import LiveRates, LiveWindows
from swimmable.streaming.change_feed import DeliveryUpserts
from tests.compare import assert_rows
from tests.made_up import (
    FIRST_OF_MAY,
    make_arrow_table,
    make_delivery,
    make_df,
    make_measurement,
    write_tables,
)
from tests.scale import collect_task_metrics

KEYS = {
    "bigint": [-(2**63), *range(-7, 7), 2**63 - 1],
    "date": [date(1969, 12, 25) + timedelta(offset) for offset in range(16)],
    "string": [
        "",
        " ",
        '"',
        "A",
        "AA",
        "B",
        "\\",
        "a",
        "ab",
        "b",
        "z",
        "é",
        "水",
        "ｚ",
        "😀",
        "𠀀",
    ],
}


@pytest.mark.parametrize("kind", KEYS)
def test_lookup_prunes_files_by_key_bounds(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(key_ranges, "ROWS_PER_FILE", 2)
    schema, keys = f"key {kind}", KEYS[kind]
    table = KeyedTable(Folder(spark, str(tmp_path)), schema, ["key"])
    # File contents, as indexes into keys: (null, 1), (3, 5), (7, 9), (11, 13).
    table.upsert(0, make_df(spark, schema, [(key,) for key in [None, *keys[1:15:2]]]))
    for lookup_keys, expected_keys, n_files in [
        ([keys[0], keys[2], keys[6], keys[10], keys[15]], [], 0),
        ([None, keys[8], keys[13], keys[13]], [None, keys[13]], 3),
        ([keys[3]], [keys[3]], 1),
    ]:
        matched_df = table.read(
            matching=make_df(spark, schema, [(key,) for key in lookup_keys])
        )
        assert_rows(matched_df, [(key,) for key in expected_keys])
        assert len(matched_df.inputFiles()) == n_files


def test_large_batch_lookup_avoids_full_table_scan(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path)), "id bigint", ["id"])
    table.upsert(0, spark.range(2_000_000))
    new_keys_df = spark.range(2_000_000, 2_010_000)
    assert table.read(matching=new_keys_df).inputFiles() == []
    matched_df = table.read(matching=new_keys_df.union(spark.range(5_000, 15_000)))
    assert (
        collect_task_metrics(spark, matched_df.collect).rows_read
        <= key_ranges.ROWS_PER_FILE + 20_000
    )
    assert matched_df.count() == 10_000


@pytest.mark.parametrize(
    "kind", [DeliveryUpserts, LiveRates, LiveWindows, SamplingCampaigns]
)
def test_micro_batch_prunes_state_files(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(key_ranges, "ROWS_PER_FILE", 500)
    station_ids = [f"S{i:05}" for i in range(8_000)]
    data_dir = write_tables(
        tmp_path / "static",
        sites=[(station_id, LAKE) for station_id in station_ids],
        station_units=[
            (station_id, station_id, 50.0, "N") for station_id in station_ids
        ],
    )
    (input_dir := tmp_path / "inbox").mkdir()
    state_row_counts = []
    original_search = NumberedParts.search

    def search_spy(*args):
        df = original_search(*args)
        state_files = (
            path.removeprefix("file://")
            for path in df.inputFiles()
            if "version=" in path
        )
        state_row_counts.append(
            sum(pq.read_metadata(path).num_rows for path in state_files)
        )
        return df

    def process_batch(ids: range) -> None:
        rows = [
            make_delivery(n, n, station_id=station_ids[n])
            | make_measurement(n, station_ids[n], FIRST_OF_MAY, 1.0)
            for n in ids
        ]
        pq.write_table(
            make_arrow_table(kind.source.schema, rows),
            input_dir / f"{ids.start}.parquet",
        )
        kind(Folder(spark, str(tmp_path / "job")), data_dir).catch_up(str(input_dir))

    process_batch(range(6_000))
    monkeypatch.setattr(NumberedParts, "search", search_spy)
    process_batch(range(5_900, 8_000))
    assert max(state_row_counts) == 500
