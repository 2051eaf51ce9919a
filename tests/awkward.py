"""Generate a small monitoring dataset covering the tables' edge cases and data quality issues.

All of the data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from swimmable.labels import LAKE, OLD_LAKE, STREAM
from tests.made_up import E_COLI, make_delivery, make_measurement

BUSY_STATION = "AUT1"
BUSY_DAY = date(2020, 7, 1)

UNITS = (
    *(f"WB_3{number % 2}00000{number % 3}_00{number}" for number in range(8)),
    *(
        "WB_31000001_001-B",
        "WB_31000001_001 ",
        'Mill "Pond", upper',
        "two\nlines",
        "back\\slash",
    ),
    *("Étang", "\U0001f30a", "Ｗ", "NA", "", None),
)
STATIONS = (
    BUSY_STATION,
    *(f"QVW{number}" for number in range(28)),
    "qvw1",
    "QVW1 ",
    "é",
    "",
)

EDGE_CASE_RESULTS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -999.0,
    1e-300,
    3e6,
    2419.6,
)
LIMIT_RESULTS = (126.0, 630.0, 298.0, 410.0, 1490.0, 2050.0, 205.0, 820.0)
EDGE_DATES = (
    *(None, date(1899, 12, 30), date(2099, 12, 31), date(2020, 2, 29)),
    *(date(2018, 3, 31), date(2018, 4, 1), date(2023, 3, 31), date(2023, 4, 1)),
    *(date(2020, 4, 30), date(2020, 5, 1), date(2020, 9, 30), date(2020, 10, 1)),
)
EDGE_CASE_PARAMETERS = (
    *("ESCHERICHIA COLI", "Escherichia coli ", "E. coli", "", " ", None),
    *("007", "NO3/NO2=N 100%", "Trübung", "x" * 300),
)
INDICATORS = ("Turbidity", "Enterococci", "Fecal coliform", "Water temperature")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = _EdgeCaseRandom(seed)
    sites, station_units = _stations(rng)
    measurements = _generate_measurements(rng)
    return {
        "measurements": measurements,
        "sites": sites,
        "station_units": station_units,
        "lab_deliveries": _generate_deliveries(rng, measurements),
        "legacy_samples": _generate_legacy_samples(rng, measurements),
        "qc_failures": _generate_qc_failures(rng),
        "prior_listings": [
            (unit, rng.choice([2018, 2022, 2024, None]))
            for unit in [*rng.choices(UNITS, k=9), "retired", None, None]
        ],
        "legacy_listings": [(unit,) for unit in [*UNITS[::2], UNITS[0], "retired"]],
        "site_type_aliases": [("Stream", STREAM), ("Spring", LAKE), (OLD_LAKE, LAKE)],
        "draft_criteria": [
            (30, "tight", E_COLI, None, None, None, 298.0),
            (10, "tight", E_COLI.upper(), "PRIMARY", None, "Y", 126.0),
            (20, "tight", E_COLI, "PRIMARY", LAKE, None, 205.0),
            (40, "other", "Turbidity", None, STREAM, None, 20.0),
        ],
    }


class _EdgeCaseRandom(random.Random):
    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.05
    ):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default


def _stations(rng: _EdgeCaseRandom) -> tuple[list, list]:
    sites = [(BUSY_STATION, OLD_LAKE), (None, STREAM), ("unsampled", STREAM)]
    mappings = [(BUSY_STATION, UNITS[0], 400.0, "Y"), (None, "orphan", 5.0, "N")]
    mappings.append(("unsampled", "WB_39000000_001", 50.0, "N"))
    for index, station in enumerate(STATIONS[1:]):
        site_types = [STREAM] * 6 + [LAKE, LAKE, OLD_LAKE, "Spring", "Stream", None]
        sites += [
            (station, rng.choice(site_types))
            for _ in range(rng.mostly(1, [0, 2, 2], 0.25))
        ]
        for _ in range(rng.mostly(1, [0, 2, 2, 3], 0.4)):
            unit = rng.mostly(UNITS[index % len(UNITS)], UNITS, 0.3)
            area = rng.choice([5.0, 9.99, 10.0, 50.0, 50.0, None, math.nan])
            mappings.append(
                (station, unit, area, rng.choice(["N", "N", "N", "Y", "Y", "y", None]))
            )
    return sites, mappings + rng.choices(mappings[1:], k=3)


def _generate_measurements(rng: _EdgeCaseRandom) -> list[dict]:
    visits = [
        (BUSY_STATION, date(2019, 9, 1) + timedelta(day)) for day in range(0, 700, 2)
    ]
    visits += [(BUSY_STATION, BUSY_DAY)] * 300
    for station in (*STATIONS, "unknown", None):
        month = rng.randint(1, 12)
        for year in rng.sample(range(2015, 2024), rng.randint(1, 8)):
            start = date(year, rng.mostly(month, range(1, 13), 0.3), 1)
            n_days = rng.randint(9, 80)
            day_offsets = rng.choices(range(n_days), k=rng.randint(1, 14))
            visits += [(station, start + timedelta(day)) for day in day_offsets]

    rows = []
    for station, day in visits:
        rain_effect = rng.gauss(0, 1)
        readings = {E_COLI: math.exp(5 + rain_effect + rng.gauss(0, 1))}
        for name in rng.sample(INDICATORS, rng.randint(0, 3)):
            readings[name] = math.exp(2.5 + rain_effect / 2 + rng.gauss(0, 0.3))
        for name, value in readings.items():
            row = make_measurement(
                0,
                station,
                rng.mostly(day, EDGE_DATES),
                rng.mostly(
                    rng.mostly(round(value, 1), LIMIT_RESULTS, 0.15),
                    EDGE_CASE_RESULTS,
                    0.03,
                ),
                parameter_name=rng.mostly(name, EDGE_CASE_PARAMETERS),
                usability=rng.mostly("USE", ["use", "USE ", "REJECT", "", None]),
                loaded_at=datetime(day.year, day.month, day.day)
                + timedelta(rng.choice([-1, 0, 2, 30, 31, 700])),
                remark=rng.mostly(
                    None, ['said "high",\r\nresampled', "trüb \U0001f30a", ""]
                ),
            )
            rows += [row] * rng.mostly(1, [2, 3])
    row_ids = rng.sample(range(-100, 2**40), len(rows))
    return [
        row | {"measurement_id": row_id}
        for row, row_id in zip(rows, row_ids, strict=True)
    ]


def _generate_deliveries(rng: _EdgeCaseRandom, measurements: list[dict]) -> list[dict]:
    edge_case_dates = (
        *(
            "2021/6/3",
            "20210604",
            " 2021-06-05 ",
            "2021-06/06",
            "2021-02-30",
            "6/7/2021",
            "202106",
        ),
        *(
            "2021-06-08\n",
            "\t2021-06-09",
            "0000-01-01",
            "2021-06-10 12:00",
            "٢٠٢١-06-11",
            "",
            None,
        ),
    )
    edge_case_results = (
        *(
            "<10",
            " <2 ",
            ">2419.6",
            "< 5",
            "<0",
            "0",
            " 12 ",
            "12.",
            ".5",
            "1e3",
            "-999",
            "+5",
        ),
        *("1,200", "NaN", "Infinity", "TNTC", "12\n", "12d", "١٢", "", None),
    )
    hold_times = (
        "21600 secs",
        "7200",
        "1.5secs",
        " 60  secs ",
        "6 hours",
        "60 SECS",
        "secs",
        "",
        None,
    )
    target_ids = [row["measurement_id"] for row in rng.sample(measurements, 150)] + [
        *range(300)
    ]
    rows = [
        make_delivery(
            delivery_id,
            rng.mostly(
                rng.choice(target_ids), [None, target_ids[0], target_ids[0]], 0.2
            ),
            hour=rng.randint(0, 20),
            lab_code=rng.choice(["LAB_A", "LAB_B", None]),
            change_kind=rng.mostly(
                "UPSERT", ["DELETE", "DELETE", "upsert", "", None], 0.2
            ),
            station_id=rng.mostly(
                rng.choice(STATIONS[:6]), [*STATIONS, "unknown", None], 0.2
            ),
            date_text=rng.mostly(
                f"2021-06-{rng.randint(1, 30)}", edge_case_dates, 0.25
            ),
            parameter_name=rng.mostly(E_COLI, EDGE_CASE_PARAMETERS),
            result_text=rng.mostly(str(rng.randint(1, 900)), edge_case_results, 0.3),
            usability=rng.mostly("USE", ["REJECT", None]),
            hold_time=rng.choice(hold_times),
        )
        for delivery_id in range(600)
    ]
    return rows + rng.choices(rows, k=40) + [rows[0]] * 60


def _generate_legacy_samples(
    rng: _EdgeCaseRandom, measurements: list[dict]
) -> list[tuple]:
    date_formats = ("{0.month}/{0.day}/{0.year}", "{0:%m-%d-%Y}", " {0:%m.%d.%Y} ")
    edge_case_dates = (
        "2/30/2019",
        "7/4-2019",
        "7/4/19",
        "2019-07-04",
        "7/4/2019\n",
        "1/1/0000",
        None,
    )
    names = ("E. coli", " E. coli\t", " E. coli　\x85", "E.  coli​", "\x1fE", "", None)
    rows = []
    for row in measurements:
        if (
            row["parameter_name"] == E_COLI
            and row["date_sampled"]
            and rng.random() < 0.7
        ):
            station_hash = sum(map(ord, row["station_id"] or ""))
            legacy_row = (
                UNITS[station_hash % len(UNITS)],
                row["station_id"],
                rng.mostly(
                    rng.choice(date_formats).format(row["date_sampled"]),
                    edge_case_dates,
                ),
                rng.choice(names),
                rng.mostly(row["result_value"], LIMIT_RESULTS, 0.1),
                (STREAM, OLD_LAKE, STREAM, LAKE, None)[station_hash % 5],
                ("N", "Y", "N", None)[station_hash % 4],
                rng.mostly((5.0, 50.0, 50.0)[station_hash % 3], [None, math.nan]),
            )
            rows += [legacy_row] * rng.mostly(1, [2])
    return rows


def _generate_qc_failures(rng: _EdgeCaseRandom) -> list[tuple]:
    pollutants = (
        "E. coli",
        "E. coli-2",
        "e. coli",
        "E. coli ",
        "Nitrate-N",
        'Solids, "total"',
        "",
    )
    entries = [f"{rng.choice(UNITS[:-1])}-{rng.choice(pollutants)}" for _ in range(14)]
    entries += [
        "-E. coli",
        f"{UNITS[1]}–E. coli",
        f" {UNITS[2]}-E. coli",
        "NA",
        "",
        None,
        "#",
    ]
    reasons = (
        'too few dates, see "notes"',
        "first line\r\nsecond line",
        "NA",
        "",
        None,
    )
    return [(entry, rng.choice(reasons)) for entry in entries + entries[:2]]
