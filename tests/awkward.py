"""Test data for a small station network, covering every boundary and tie the queries handle.

All names, malformed lines and invalid values here are synthetic.
"""

import math
import random
from datetime import timedelta

from skygauge.functions.clock import DAY, HOUR
from skygauge.functions.plausibility import ALL_METRICS, DESCRIPTION, NUMERIC_METRICS
from tests.helpers import parse_ts, box

CLEAR_LABEL = "sky is clear"
MICROSECOND = timedelta(microseconds=1)
DAYS = [parse_ts("2015-12-30") + n * DAY for n in range(645)]

# Names cover UTF-16 vs. code point sort order, quotes, case-only differences and a country name.
STATIONS = [
    ("Arden", 45.0, 10.0),
    ("arden", 45.0, 10.0),
    ("Ｚed", 45.0, 10.25),
    ("𝒵ed", 45.0, 9.75),
    ('St. "Ω" d\'Or', 45.3, 10.0),
    ("Date Line", -16.5, 180.0),
    ("Far East", -16.75, 179.9),
    ("Far West", -16.25, -179.9),
    ("Pole", 90.0, 33.0),
    ("Lake ; Isle", 41.5, 1.5),
    ("Under_Score", 30.0, -75.0),
    ("Silent", -60.0, 80.0),
]
CITIES = [city for city, _, _ in STATIONS[:-1]] + ["Unlisted", ""]
PLACES = [
    (5, 45.0, 10.1, "South Arden"),
    (2, 45.0, 10.1, "Arden"),
    (3, -17.0, -179.5, 'Île "A/B" 100%'),
    (4, 80.0, 0.0, "all"),
    (9, 40.0, 0.0, "world"),
]
ZONES = [
    (4, "Europe/Rome", [box(0, 40, 10, 50), box(1, 41, 2, 42)]),
    (6, "Asia/Kathmandu", [box(10, 40, 20, 50)]),
    (1, "America/St_Johns", [box(9.9, 45.2, 10.1, 45.4), box(10, 45.35, 10.05, 45.38)]),
    (7, "Pacific/Kiritimati", [box(170, -20, 180, 0)]),
    (8, "Pacific/Pago_Pago", [box(-180, -20, -170, 0)]),
]
EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -9999.0,
    0.0,
    100.0,
    220.0,
    330.0,
    1100.0,
]
EDGE_CASE_VALUES += [219.99, 273.15, 305.15, 280.005]
EDGE_CASE_CELLS = [
    "",
    " ",
    "NaN",
    "1e999",
    "1_0",
    "5d",
    "\t5",
    "284590",
    "101325",
    "0855",
    " +2.85e2 ",
]
EDGE_CASE_DESCRIPTIONS = [
    None,
    "",
    " ",
    "Sky Is Clear",
    f" {CLEAR_LABEL}",
    f"{CLEAR_LABEL} ",
    "ÉCLAIR",
    "Ｚ",
    "𝒵",
]
OFFSETS = [0 * HOUR] * 6 + [MICROSECOND, -MICROSECOND, HOUR / 2]
DELAYS = [HOUR] * 5 + [-HOUR, 6 * HOUR, DAY + HOUR, DAY + HOUR + MICROSECOND, 90 * DAY]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    readings, conditions = _generate_live_rows(rng)
    tables = {
        "stations": list(STATIONS),
        "places": list(PLACES),
        "zones": list(ZONES),
        "readings": readings,
        "conditions": conditions,
        "feed_lines": _generate_feed_lines(rng),
        "station_lines": _generate_station_lines(rng),
        "mobile_reports": _generate_mobile_reports(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _measure(rng, metric, ts):
    """Generate a measurement, rounded to a whole number so that ties are common."""
    seasonality = math.sin(ts.toordinal() / 58.13)
    base = {
        "temperature": 286 + 20 * seasonality,
        "humidity": 60,
        "pressure": 1010,
    }.get(metric, 5)
    return float(round(base) + rng.choice([0, 0, 0, 0, 1, -3]))


def _generate_description(rng, city):
    is_edge_case = rng.random() < (0.05 if len(city) % 2 else 0.3)
    return rng.choice(EDGE_CASE_DESCRIPTIONS) if is_edge_case else CLEAR_LABEL


def _generate_live_rows(rng):
    readings, conditions = [], []
    for city in CITIES:
        for day in rng.sample(DAYS, 580):
            for hour in rng.choices([0, 2, 6, 9, 12], k=4):
                ts = day + hour * HOUR + rng.choice(OFFSETS)
                event_ts = None if rng.random() < 0.01 else ts
                for metric in [*NUMERIC_METRICS, "Temperature"][
                    : rng.choice([1, 1, 3, 4])
                ]:
                    is_edge_case = rng.random() < 0.04
                    value = (
                        rng.choice(EDGE_CASE_VALUES)
                        if is_edge_case
                        else _measure(rng, metric, ts)
                    )
                    readings.append(
                        (city, event_ts, metric, value, ts + rng.choice(DELAYS))
                    )
                conditions.append(
                    (
                        city,
                        event_ts,
                        _generate_description(rng, city),
                        ts + rng.choice(DELAYS),
                    )
                )
    return [rows + rng.choices(rows, k=500) for rows in (readings, conditions)]


def _generate_feed_lines(rng):
    rows = []
    for file_id in range(28):
        metric = (*ALL_METRICS, "wind")[file_id % 5]
        cities = rng.choices(CITIES, k=7)
        column_names = [
            rng.choice(["", " "]) + city.replace(" ", "_") for city in cities
        ]
        header = ",".join(["datetime", *column_names])
        times = [day + rng.choice([0, 7, 12]) * HOUR for day in rng.sample(DAYS, 300)]
        if file_id == ALL_METRICS.index(DESCRIPTION):
            times += [
                parse_ts("2017-03-01") + n * HOUR for n in range(92 * 24) if n % 24 < 17
            ]
        lines = [_generate_data_line(rng, metric, cities, ts) for ts in times]
        lines += [
            "",
            "2017-02-30 00:00:00,1",
            "2017-01-01 00:00,1",
            "2017-01-01 00:00:00",
        ]
        lines = {25: lines, 26: [header], 27: ["datetime"]}.get(
            file_id, [*lines[:2], header, *lines[2:], "xdatetime,Other"]
        )
        metadata = (
            rng.choice("ab"),
            metric,
            parse_ts("2018-01-01") + rng.randrange(3) * DAY,
        )
        conflicting_metadata = ("c", "humidity", parse_ts("2019-01-01"))
        rows += [
            (file_id, 2 * n + 1, *(conflicting_metadata if n == 5 else metadata), line)
            for n, line in enumerate(lines)
        ]
    return rows


def _generate_data_line(rng, metric, cities, ts):
    def generate_cell(city):
        if metric == DESCRIPTION:
            return _generate_description(rng, city) or ""
        is_edge_case = rng.random() < 0.05
        return (
            rng.choice(EDGE_CASE_CELLS)
            if is_edge_case
            else str(_measure(rng, metric, ts))
        )

    n_cells = len(cities) + rng.choice([0] * 20 + [-2, 1])
    return ",".join([str(ts), *map(generate_cell, [*cities, "surplus"][:n_cells])])


def _generate_station_lines(rng):
    names = [" Arden ", "ARDEN", "Silent", "New_One", "", " ", "𝒵ed", "City"]
    coordinates = [
        "45",
        " 45.0",
        "+1e1",
        "-90",
        "180",
        "90.1",
        "",
        "NaN",
        "5d",
        ".5",
        "Latitude",
    ]

    def generate_line():
        name = rng.choice(names)
        return ",".join([name, *rng.choices(coordinates, k=rng.choice([1, 2, 2, 3]))])

    return [
        (file_id, n, generate_line())
        for file_id in range(4)
        for n in range(file_id, 25)
    ]


def _generate_mobile_reports(rng):
    lats = [45.0, 45.0, 45.1, 45.2, 40.0, 50.0, -16.5, 90.0, -90.0, 0.0, -1e-9]
    lats += [91.0, None, math.nan]
    lons = [10.0, 10.0, 10.125, 9.9, 0.0, 180.0, -180.0, 179.99, -180.5, None, math.inf]
    reports = [
        (
            report_id,
            rng.randrange(300),
            rng.choice(DAYS) + rng.choice([1, 3, 7]) * HOUR if report_id % 50 else None,
            rng.choice(lats),
            rng.choice(lons),
            rng.choice([280.0, 290.5, *EDGE_CASE_VALUES]),
        )
        for report_id in range(1500)
    ]
    return reports + rng.choices(reports, k=200)
