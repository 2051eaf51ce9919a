"""Tests for connected components of linked units against a reference breadth-first search."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from swimmable.operators.components import group_linked_units
from tests.compare import assert_rows
from tests.made_up import make_df


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    units_by_station = defaultdict(set)
    stations_by_unit = defaultdict(set)
    for station, unit in edges:
        if station is not None and unit is not None:
            units_by_station[station].add(unit)
            stations_by_unit[unit].add(station)

    rows, unvisited = [], set(stations_by_unit)
    while unvisited:
        component, stations = [unvisited.pop()], set()
        for unit in component:
            stations |= stations_by_unit[unit]
            adjacent = unvisited & set().union(
                *(units_by_station[station] for station in stations_by_unit[unit])
            )
            unvisited -= adjacent
            component += adjacent
        rows += [
            (unit, min(component), len(component), len(stations)) for unit in component
        ]
    return rows


@pytest.mark.usefixtures("either_scale")
def test_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    reaches = rng.sample([f"reach {i}" for i in range(150)], 150)
    chain_edges = [
        (f"border {i}", unit) for i in range(149) for unit in reaches[i : i + 2]
    ]
    star_edges = [("hub", f"spoke {i}") for i in range(100)]
    random_edges = [
        (f"S{rng.randrange(60)}", f"U{rng.randrange(90)}") for _ in range(120)
    ]
    special_cases = [
        (None, "U1"),
        (None, "spoke 1"),
        ("hub", None),
        ("S1", None),
        ("", ""),
        ("", "é"),
    ]
    edges = chain_edges + chain_edges[:5] + star_edges + random_edges + special_cases
    components_df = group_linked_units(
        make_df(spark, "station_id string, au string", edges)
    )
    assert_rows(components_df, reference_connected_components(edges))
