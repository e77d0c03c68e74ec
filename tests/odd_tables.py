"""Small input tables full of awkward rows. All of their content is made up for the tests."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from peerlift import schemas
from tests.support import make_arrow_table, at

SCHEMAS = {
    "rides": schemas.RIDES,
    "roster": schemas.ROSTER,
    "ride_extract": schemas.RIDE_EXTRACT,
    "stored_segments": schemas.SEGMENT_LABELS,
    "stored_target_segments": schemas.TARGET_LABELS,
    "stored_profiles": schemas.FEATURE_PROFILES,
}

HOT_CUSTOMER = 2**62
CUSTOMERS = [-7, 0, *range(1, 40)]

# Boundaries of the default history and windows, plus times skipped or repeated by DST transitions.
BOUNDARY_TIMESTAMPS = [
    at("2024-02-29 23:59:59.999999"),
    at("2024-03-01 00:00:00"),
    at("2024-03-10 02:30:00"),
    at("2024-03-29 00:00:00"),
    at("2024-05-05 02:30:00"),
    at("2024-10-15 00:00:00"),
    at("2024-11-03 01:30:00"),
    at("2024-12-10 23:59:59.999999"),
    at("2024-12-11 00:00:00"),
    at("2024-12-31 23:59:59.999999"),
    at("2025-01-01 00:00:00"),
    at("2025-01-08 23:59:59.999999"),
    at("2025-01-30 00:00:00"),
    at("2025-02-05 00:00:00"),
    at("2025-02-05 23:59:59.999999"),
    at("2025-02-06 00:00:00"),
]

STATUSES = (
    ["DELIVERED"] * 8
    + ["CANCELLED"] * 3
    + ["PENDING", "delivered", "DELIVERED ", "DELIVERED\xa0", "", None]
)
NOTES = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "line\r\nbreak\n",
    "back\\slash\\",
    "\\N",
    "ünï📦",
]

# Deliberately malformed values that simulate a corrupt export.
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "\\N",
    "1.0",
    "1e2",
    "١",
    "7\n",
    "\t7",
    "+",
    "9223372036854775808",
    " +007 ",
    "-7",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10 00:00:00",
    "2025-02-29",
    "2024-02-29T01:02:03.000004",
    "2025-01-01 24:00:00",
    "2025-01-01 10:00:60",
    "2025-01-01 10:00",
    "2025-01-01 10:00:00.1234567",
    "2025-01-01 10:00:00Z",
    "2025-1-1",
    "2025-01-01\n",
    " 2025-01-01 ",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, boundary timestamps and skew (one customer has a third of the rows)."""
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        if rng.random() < 0.15:
            return rng.choice(BOUNDARY_TIMESTAMPS)
        days_back = rng.randrange(rng.choice([10, 60, 400]))
        return datetime(2025, 2, 7) - timedelta(
            days=days_back, minutes=rng.choice([0, rng.randrange(1440)])
        )

    rides = []
    for order_id in range(900):
        customer = rng.choices(
            [HOT_CUSTOMER, None, rng.choice(CUSTOMERS[: rng.randint(1, 41)])],
            [10, 1, 19],
        )[0]
        created_at = random_timestamp()
        loaded_at = created_at + timedelta(
            hours=rng.choice([0, 0, 0, 5, -30, 24, 24 * 9])
        )
        credited = rng.choice([1, 1, 1, 1, 0, 0, 2, 4, -1, None])
        status = rng.choice(STATUSES)
        note = rng.choice(NOTES)
        row = (
            order_id // 2,
            customer,
            None if rng.random() < 0.02 else created_at,
            status,
            credited,
            loaded_at,
            note,
        )
        rides += [row] * rng.choice([1, 1, 1, 1, 2, 3])

    roster = [(HOT_CUSTOMER, random_timestamp()) for _ in range(60)]
    roster += [
        (customer, random_timestamp())
        for customer in CUSTOMERS[::2]
        for _ in range(rng.randint(1, 3))
    ]
    roster += [row[1:3] for row in rng.sample(rides, 12)]
    roster += [
        (None, None),
        (None, BOUNDARY_TIMESTAMPS[5]),
        (4, None),
        (5, None),
        (777, BOUNDARY_TIMESTAMPS[3]),
        *roster[::7],
    ]

    def make_extract_row(line_id: int) -> tuple:
        fields = [
            str(rng.choice(CUSTOMERS)),
            str(random_timestamp()),
            rng.choice(STATUSES),
            "1",
        ]
        for field_index, edge_cases in (
            (0, EDGE_CASE_NUMBERS),
            (1, EDGE_CASE_TIMESTAMPS),
            (3, EDGE_CASE_NUMBERS),
        ):
            if rng.random() < 0.3:
                fields[field_index] = rng.choice(edge_cases)
        return (line_id, rng.choice([None, *range(400, 500)]), *fields)

    def make_profile(cluster: int) -> tuple:
        recency, period_days, *other_features = (
            rng.uniform(0, scale) for scale in (30, 50, 20, 1, 2, 20)
        )
        return (cluster, recency, period_days, *other_features, 0.5)

    profiles = [make_profile(cluster) for cluster in (4, 2, 0, 3)]
    return {
        "rides": rides,
        "roster": roster,
        "ride_extract": [make_extract_row(line_id) for line_id in range(400)],
        "stored_segments": [
            (customer, rng.randrange(5)) for customer in CUSTOMERS[3:34]
        ]
        + [(0, 9), (888, 7)],
        "stored_target_segments": [
            (customer, rng.randrange(6)) for customer in [HOT_CUSTOMER, *CUSTOMERS[:25]]
        ],
        "stored_profiles": [*profiles, (1, *profiles[1][1:])],
    }


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)
