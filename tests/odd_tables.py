"""A small dataset with dirty data in every table and a third of the rows skewed into one group.

All values, including the corrupted ones, are synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from holdshort.sources.schemas import FLIGHT_FIELDS, TABLES
from tests.support import make_flight, write_rows

EDGE_CASE_NUMBERS = [
    *(
        "c-02",
        "2",
        " c-2 ",
        "c-c-2",
        "2c-",
        "\tc-+2\n",
        "c-0000000000002",
        "c-30",
        "c-29",
    ),
    *(
        "C-2",
        "c-2.0",
        "c--2",
        "c-13",
        "c-0",
        "c–2",
        "cc--2",
        "c-٢",
        "c-2\x00",
        " 2",
        "c-1e1",
    ),
    *("c-2147483647", "c--2147483648", "c-2147483648", "c-", "n/a", "", None),
]
EDGE_CASE_TIMES = [
    0,
    5,
    45,
    130,
    160,
    235,
    239,
    240,
    1260,
    2359,
    2400,
    -1,
    2**63 - 1,
    -(2**63),
    None,
]
EDGE_CASE_CODES = ["", " X", "x", "X ", "Ｘ", "😀", "a=b", "X_1", "note " * 300, None]
EDGE_CASE_VALUES = {
    "month_of_year": EDGE_CASE_NUMBERS,
    "day_of_month": EDGE_CASE_NUMBERS,
    "day_of_week": EDGE_CASE_NUMBERS,
    "dep_time": EDGE_CASE_TIMES,
    "unique_carrier": EDGE_CASE_CODES,
    "origin": EDGE_CASE_CODES,
    "dest": EDGE_CASE_CODES,
    "distance": [0, -1, 500, 501, 1000, 1001, 4_000_000_000, None],
    "dep_delayed_15min": [None],
}
EDGE_CASE_LINES = [
    *(
        None,
        "",
        "   ",
        "\t",
        "Month,DayofMonth,DayOfWeek",
        " Month,,,,,,,,",
        ",,,,,,,,",
    ),
    *("c-1;c-2;c-3;900;C1;X;Y;700;N", "c-1,c-2,c-3,900,C1,X,Y,700,N,", "c-1,c-2,c-3"),
    *('c-1,c-2,c-3,900,"C,1",X,Y,700,N', " c-1 , ,c-3, 0715 ,c1 ,X,Y,  , tRuE "),
    *(f"c-1,c-2,c-3,{n},C1,X,Y,700,y" for n in ("19:34", "+7", "-0", "\t7", "7.0")),
    *(f"c-1,c-2,c-3,900,C1,X,Y,{n},FALSE" for n in (2**63, -(2**63))),
    *(
        f"c-1,c-2,c-3,900,C1,X,Y,{suffix}"
        for suffix in ("412 mi,N", "7,maybe", "7,falſe", "7,N\n")
    ),
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the edge-case tables and return the data directory.

    Flights have no summer dates, so autumn dates are assigned to 2001 until the feed
    fills the gap.
    """
    rng = random.Random(7)

    def generate_flight(row_id: int, months=(1, 2, 10, 11, 12)) -> dict:
        is_delayed = rng.random() < 0.3
        if rng.random() < 1 / 3:
            return make_flight(row_id, 2, 14, dep_delayed_15min=is_delayed)
        fields = make_flight(
            row_id,
            rng.choice(months),
            rng.randint(12, 16),
            dep_time=rng.choice([0, 5, 6, 9, 10, 17, 18, 21, 22]) * 100
            + rng.choice([0, 59]),
            unique_carrier=rng.choice(["C1", "C1", "C2", "C3"]),
            origin=rng.choice("XXYZ"),
            dest=rng.choice("XYYZ"),
            distance=rng.randint(100, 1500),
            dep_delayed_15min=is_delayed,
        )
        fields_to_corrupt = [name for name in EDGE_CASE_VALUES if rng.random() < 0.06]
        return fields | {
            name: rng.choice(EDGE_CASE_VALUES[name]) for name in fields_to_corrupt
        }

    def sample_timestamp() -> datetime | None:
        return rng.choice([None, *(datetime(2001, 1, day) for day in (1, 2, 3))])

    edge_cases = [
        {name: value} for name, values in EDGE_CASE_VALUES.items() for value in values
    ]
    flights = [generate_flight(row_id) for row_id in rng.sample(range(-50, 2000), 600)]
    flights += [
        make_flight(2**62 + n, **overrides) for n, overrides in enumerate(edge_cases)
    ]
    flights.append({"row_id": -(2**63), **dict.fromkeys(FLIGHT_FIELDS)})
    ids = [row["row_id"] for row in flights]

    feed = [
        generate_flight(row_id, (2, 6, 12))
        for row_id in [*range(3000, 3450), *ids[:10]]
    ]
    feed = [row | {"reported_at": datetime(2000, 12, 1)} for row in feed + feed[:30]]
    corrections = [
        generate_flight(
            rng.choice([ids[0], rng.choice(ids), rng.randint(4000, 4020)]), (1, 7, 12)
        )
        | {
            "change_id": n,
            "changed_at": sample_timestamp(),
            "withdrawn": rng.choice([False, None, True]),
        }
        for n in range(200)
    ]
    edge_case_scores = [
        0.0,
        -0.0,
        0.07,
        0.3,
        0.5,
        0.57,
        1.0,
        1.5,
        -1.0,
        float("nan"),
        None,
    ]
    scores = [
        {
            "row_id": rng.choice([ids[1], rng.choice(ids), rng.choice(ids)]),
            "model_id": rng.choice([1, 1, 2, 3, 9, None]),
            "fold": rng.choice([0, 0, 1, 1, None]),
            "target": rng.choice([0, 0, 0, 1, 1, -1, None]),
            "score": rng.choice([0.25, rng.random(), rng.choice(edge_case_scores)]),
        }
        for _ in range(900)
    ]
    scores += [
        row | {"model_id": n} for row in scores if row["model_id"] == 2 for n in (4, 5)
    ]
    scores.append(
        {"row_id": ids[2], "model_id": 6, "fold": 0, "target": 0, "score": 0.1}
    )
    trials = [(1, 0.1, 4), (2, 0.1, 6), (3, 0.1, 10), (4, None, 6), (5, 0.01, None)]
    trials += [(6, 0.3, 6), (7, 0.3, 8)]
    edge_case_event_values = [None, None, float("nan"), float("inf"), -3.5, 1e15]
    events = [
        {
            "event_id": rng.randint(0, 50),
            "ts": rng.choice(
                [
                    sample_timestamp(),
                    datetime(2001, 1, 1) + timedelta(days=2 * rng.random()),
                ]
            ),
            "user_id": rng.choice([1, 1, 2, rng.randint(3, 40), None]),
            "event_type": rng.choice(["view", "view", "View", "", None]),
            "value": rng.choice(
                [rng.random(), 100 * rng.random(), rng.choice(edge_case_event_values)]
            ),
        }
        for _ in range(400)
    ]
    duplicate_event = {
        "event_id": 1,
        "ts": datetime(2001, 1, 2),
        "user_id": 1,
        "event_type": "view",
    }

    tables = {
        "flights": flights,
        "seasonal_flights": flights,
        "scheduled_flights": [generate_flight(row_id, (1,)) for row_id in range(150)],
        "flight_feed": feed,
        "flight_corrections": corrections + corrections[:20],
        "flight_lines": [
            {"line_id": n, "file_name": f"export_{n % 2}.csv", "line_text": text}
            for n, text in enumerate(EDGE_CASE_LINES * 2)
        ],
        "flight_scores": scores,
        "model_trials": [
            dict(zip(TABLES["model_trials"], row, strict=True)) for row in trials
        ],
        "events": events
        + [duplicate_event | {"value": 2.5}] * 130
        + [duplicate_event] * 70,
    }
    for name, rows in tables.items():
        write_rows(data_dir, name, rng.sample(rows, len(rows)))
    return str(data_dir)
