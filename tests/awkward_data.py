"""Small synthetic input tables that combine edge cases and data quality issues.

The data is skewed: one taxi, one ride, one company and one trip ID each account for about a third
of their table's rows.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import trip
from tripmart.schemas import TRIP_FIELDS

COMPANIES = [
    "Amber Cab",
    "Amber Cab ",
    "AMBER CAB",
    "Ambér Cab.",
    "Ambr Cabs",
    "",
    " ",
    'The "Best", Inc.',
    'Back\\slash\\" Taxi',
    "#1 Taxi",
    "Two\nLines\r\nCab",
    "ＦＵＬＬ width",
    "🚕 Taxi",
    "null",
]
PAYMENT_TYPES = ["Cash", "Cash ", "CASH", "Credit Card", ""]
AREAS = [1, 1, 1, 2, 3, 8, 77, 0, -1, 9999]

# Covers reporting period boundaries, a week of consecutive days, a DST gap and out-of-range years.
TIMESTAMPS = [
    datetime(2025, 12, 2, 23, 59, 59, 999_999),
    datetime(2025, 12, 3),
    *(datetime(2025, 12, 27, 9) + timedelta(days=day) for day in range(9)),
    datetime(2026, 1, 20, 22),
    datetime(2026, 1, 31, 23, 59, 59),
    datetime(2026, 1, 31, 23, 59, 59, 500_000),
    datetime(2026, 3, 8, 2, 30),
    datetime(1969, 12, 31, 23, 50),
    datetime(2036, 2, 29, 12),
]

INVALID_NUMBERS = [
    "",
    "n/a",
    "NaN",
    "-Infinity",
    "7,5",
    "$12.50",
    "1e999",
    "12d",
    "0x1F",
    "12\n",
    "١٢",
]
UNUSUAL_NUMBERS = [
    " 4.2 ",
    "+3.5",
    "1.2E+01",
    "12.0",
    "12.5",
    ".5",
    "5.",
    "-0",
    "0.005",
    "1e8",
]
INVALID_TIMESTAMPS = [
    "",
    "2025-12-28",
    "2025-02-30T08:00:00",
    "2025-12-28 08:00:00",
    "2025-12-28T08:00:00Z",
]
BODIES_WITHOUT_RECORDS = [
    "[]",
    "",
    "null",
    '{"error": true}',
    '[{"trip_id": "cut',
    "[{'trip_id': 'single quotes'}]",
    "[{}] [{}]",
    "[{}], [{}]",
    "[{}, null]",
    "[{}, 1]",
    '[{}, "{}"]',
    r'[{}, "\u007B}"]',
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    trips = [_random_trip(rng, f"t{i}") for i in range(260)]
    duplicated_ride = trip(
        taxi_id="shared", start="2025-12-29 10:00", end="2025-12-29 10:20"
    )
    trips += [{**duplicated_ride, "trip_id": f"copy{i}"} for i in range(130)]
    trips += [_random_trip(rng, trip_id) for trip_id in ("t1 ", "T1", "")]
    trips += [trip("only outlier", start="2025-12-10 10:00", fare=-1)]
    trips += [
        trip(
            "no money", start="2025-12-11 10:00", fare=None, tips=None, trip_total=None
        )
    ]
    return {
        "trips": trips,
        "trip_loads": _generate_loads(rng, trips),
        "trip_feed": _generate_feed(rng),
        "raw_pages": _generate_pages(rng),
    }


def _random_trip(rng: random.Random, trip_id: str | None) -> dict:
    offset_seconds = rng.choice([0, 0, 900, 3600, 4 * 3600, rng.uniform(0, 40_000)])
    start = rng.choice(TIMESTAMPS) + timedelta(seconds=offset_seconds)
    fare = rng.choice([-1, 0, 0.01, 7.25, 7.25, 10, 32, 999.99])
    tips = rng.choice([0, 1, 2.5, -1])
    discrepancy = rng.choice(
        ["0", "0.10", "0.11", "0.39", "0.40", "0.50", "0.60", "0.61", "-3"]
    )
    row = trip(
        trip_id,
        taxi_id=rng.choice(["shared", "", "cab1", "CAB1", f"cab{rng.randrange(30)}"]),
        start=start,
        end=start
        + timedelta(seconds=rng.choice([-900, 0, *[900, 1800, 7.5, 5 * 3600] * 4])),
        trip_seconds=rng.choice(
            [-5, 0, 60, 900, 10_800, 10_801, *rng.sample(range(3000), 12)]
        ),
        trip_miles=rng.choice(
            [0, -1, 100, 100.01, "nan", "inf", *rng.sample(range(1, 20), 12)]
        ),
        pickup=rng.choice(AREAS),
        dropoff=rng.choice(AREAS),
        fare=fare,
        tips=tips,
        trip_total=Decimal(str(fare)) + Decimal(str(tips)) + 1 + Decimal(discrepancy),
        payment_type=rng.choice(PAYMENT_TYPES),
        company=rng.choice(COMPANIES),
        pickup_centroid_latitude=rng.choice(
            ["nan", *(41 + step / 50 for step in range(20))]
        ),
        dropoff_centroid_longitude=rng.choice(["-inf", -87.5, -87.6, -87.7]),
    )
    return {
        name: None if name != "trip_id" and rng.random() < 0.05 else value
        for name, value in row.items()
    }


def _apply_random_corrections(rng: random.Random, row: dict, corrections: dict) -> dict:
    changed_fields = rng.sample(list(TRIP_FIELDS)[1:], rng.choice([0, 0, 1, 5]))
    return {**row, **{name: corrections[name] for name in changed_fields}}


def _generate_loads(rng: random.Random, existing_trips: list[dict]) -> list[dict]:
    candidate_trips = existing_trips[:40] + [
        _random_trip(rng, f"new{i}") for i in range(60)
    ]
    return [
        {
            **_apply_random_corrections(rng, row, _random_trip(rng, None)),
            "load_no": load_no,
        }
        for load_no in (0, 2, 10)
        for row in [*rng.sample(candidate_trips, 50), _random_trip(rng, None)]
    ]


def _random_record(rng: random.Random, trip_id: str | None) -> dict:
    raw_record = {}
    for name, value in _random_trip(rng, trip_id).items():
        if isinstance(value, datetime):
            raw_record[name] = (
                rng.choice(INVALID_TIMESTAMPS)
                if rng.random() < 0.05
                else value.isoformat()
            )
        elif value is None or isinstance(value, str):
            raw_record[name] = value
        else:
            raw_record[name] = (
                rng.choice(INVALID_NUMBERS + UNUSUAL_NUMBERS)
                if rng.random() < 0.1
                else str(value)
            )
    return {**raw_record, "pickup_census_tract": rng.choice([None, "00000000001"])}


def _generate_records_with_duplicates(rng: random.Random, count: int) -> list[dict]:
    latest_by_id, records = {}, []
    for _ in range(count):
        trip_id = rng.choice(
            ["busy", "busy", None, *(f"r{rng.randrange(120)}" for _ in range(3))]
        )
        new_record = _random_record(rng, trip_id)
        latest_by_id[trip_id] = _apply_random_corrections(
            rng, latest_by_id.get(trip_id, new_record), new_record
        )
        records.append(latest_by_id[trip_id])
    return records


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = []
    for i, record in enumerate(_generate_records_with_duplicates(rng, 300)):
        delay = timedelta(days=5 * (i // 15 + rng.randrange(3)))
        row = {
            **record,
            "record_id": (i - 5) * 10**15 + i,
            "published_at": datetime(2025, 12, 17) + delay,
            "pickup_centroid_location": {"type": "Point", "coordinates": [-87.6, 41.9]},
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_pages(rng: random.Random) -> list[dict]:
    records = _generate_records_with_duplicates(rng, 200)
    extra_fields = [
        {},
        {},
        {"note": "{a, b}"},
        {"Note": None, "é": {"fare": "1"}},
        {"fare": 12.5},
    ]
    bodies = list(BODIES_WITHOUT_RECORDS)
    for offset in range(0, len(records), 20):
        page = [
            {
                **{k: v for k, v in record.items() if rng.random() < 0.97},
                **rng.choice(extra_fields),
            }
            for record in records[offset : offset + 22]
        ]
        bodies.append(
            json.dumps(
                page, indent=rng.choice([None, 2]), ensure_ascii=offset % 40 == 0
            )
        )
    rng.shuffle(bodies)
    return [{"page_no": 9_990 + i, "body": body} for i, body in enumerate(bodies)]
