"""Randomly generated source tables in which nearly every row is an edge case. All data is synthetic.

Names, IDs and timestamps come from small pools so that ties, duplicates and overlaps are common.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.tables import FIELD_NAMES, BASE_TABLES

# Cover two midnights, both prime-time boundaries, and New York's daylight saving time gap.
ANCHOR_TIMES = [
    datetime(2024, 3, 6, 23, 57),
    datetime(2024, 3, 9, 18, 58),
    datetime(2024, 3, 9, 22, 57),
    datetime(2024, 3, 9, 23, 56),
    datetime(2024, 3, 10, 1, 58),
    datetime(2024, 3, 11, 12, 0),
]
PLACES = ["Émar", "Borvia", "Cael"]
CHANNELS = ["Ñorte 1", "Kite", 'Q "Extra", East\\West', "Delta", " Kite"]
DISPLAY_NAMES = ["Aurvel One", "Tessomar Sport", "Kite", ""]


class _RandomDataGenerator(Random):
    def maybe(self, value, null_probability: float = 0.06):
        return None if self.random() < null_probability else value

    def spelled(self, names: list[str]) -> str | None:
        name = self.choice(names)
        return self.maybe(
            self.choice([name, name, name.upper(), name.lower(), name + "  "])
        )

    def moment(self) -> datetime:
        seconds = self.choice([0, 0, 0, 0.5, 10, 30, 30, 59, 59.75])
        return self.choice(ANCHOR_TIMES) + timedelta(
            minutes=self.randrange(7), seconds=seconds
        )

    def measure(self) -> Decimal | None:
        numbers = ["0", "-1", "1.005", "12.5", "12.5", "14.3333", "101", "9000"]
        return self.maybe(Decimal(self.choice(numbers)))

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows


def make_messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    return {
        "hit_params": [(1, 1), (2, 2), (3, 3), (4, 3), (5, None), (6, 9)],
        "source_assets": [_make_asset(rng, asset_id) for asset_id in range(24)],
        "metadata_fields": [
            *enumerate(FIELD_NAMES),
            (20, "SPORTS "),
            (21, " events"),
            (22, None),
        ],
        "metadata_values": rng.with_repeats(_make_metadata(rng)),
        "markets": [
            (1, "Émar", 1, "North"),
            (2, "Borvia", 2, "NORTH "),
            (3, None, 3, None),
            (4, "Cael", None, "South"),
        ],
        "media_sources": [
            (feed, market_id, rng.spelled(PLACES[:2]), rng.spelled([*CHANNELS, "Kyte"]))
            for feed, market_id in enumerate([1, 1, 1, 1, 2, 2, 2, 2, 3, 4, None])
        ],
        "country_map": _make_name_map(rng, PLACES, ["Big Émar", "Borvia"]),
        "channel_map": _make_name_map(rng, CHANNELS[:4], DISPLAY_NAMES),
        "label_bridges": _make_bridges(),
        "hits": rng.with_repeats([row for _ in range(500) for row in _make_hits(rng)])
        + _make_boundary_hits(),
        "audience_minutes": rng.with_repeats(_make_audience(rng)),
        "rating_files": [_make_rating_file(rng, file_index) for file_index in range(7)],
    }


def _make_asset(rng: _RandomDataGenerator, asset_id: int) -> tuple:
    params_id = rng.maybe(rng.choice([1, 1, 2, 2, 3, 4, 5, 77]))
    return asset_id, params_id, rng.maybe(rng.choice(ANCHOR_TIMES), 0.2)


def _make_metadata(rng: _RandomDataGenerator) -> list[tuple]:
    edge_case_starts = [" 2024-03-06T00:00:00 ", "2024-02-30 10:00:00"]
    value_generators = {
        0: lambda: rng.spelled(["archery", "Boxing", "Épée", ""]),
        1: lambda: rng.spelled(["Heats", "Final\r\nround"]),
        2: lambda: rng.spelled(["100m", "Team, mixed", "Relay"]),
        3: lambda: rng.spelled(["yes", "yes", "no", "no", "", "tbc", " yes", "Medal"]),
        4: lambda: rng.choice([str(rng.moment()), *edge_case_starts]),
        5: lambda: rng.choice(
            [str(rng.moment()), "2024-03-12 00:00:00.5", "2024-03-12", ""]
        ),
        6: lambda: rng.spelled(["approved", "approved", "pending"]),
    }
    rows = [
        (asset_id, field_id, generate_value())
        for asset_id in range(22)
        for field_id, generate_value in value_generators.items()
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]
    edge_case_rows = [
        (0, 20, "Zorbing"),
        (1, 21, "Ignored"),
        (22, 22, "x"),
        (23, 99, "x"),
    ]
    return [*rows, *edge_case_rows, (None, 0, "x")]


def _make_name_map(
    rng: _RandomDataGenerator, names: list[str], display_names: list[str]
) -> list[tuple]:
    rows = [
        (name.upper(), name, display_name)
        for name, display_name in zip(names, display_names)
    ]
    extra = [
        (rng.spelled(names), rng.spelled(names), rng.spelled(display_names))
        for _ in names
    ]
    return [*rows, *extra, rows[0], (None, names[0], display_names[0])]


def _make_bridges() -> list[tuple]:
    base_rows = BASE_TABLES["label_bridges"]
    total_rows = [(bridge, flag, "All") for bridge, flag, _ in base_rows]
    edge_case_rows = [
        ("live", "Other ", "ALL "),
        ("medal", "tbc", None),
        ("medal", None, "Unknown"),
        base_rows[0],
    ]
    return base_rows + total_rows + edge_case_rows


def _make_hits(rng: _RandomDataGenerator) -> list[tuple]:
    start = rng.moment()
    duration = rng.choice(
        [0, -20, -90, 0.25, 1, 10, 20, 30, 30, 30, 50, 60, 60, 90, 120, 150]
    )
    if rng.random() < 0.03:
        duration = rng.choice([1500, 1500, 86_400, 172_860, -86_340])
    stop = start + timedelta(seconds=duration)
    offset = timedelta(seconds=rng.choice([0, 0, 0, 19_800, -3600.5]))
    timestamps = [
        rng.maybe(ts, 0.02) for ts in (start, stop, start - offset, stop - offset)
    ]
    feed = rng.maybe(rng.randrange(12), 0.02)
    return [
        (
            rng.randrange(300),
            rng.maybe(int(rng.triangular(0, 26, 0)), 0.02),
            feed,
            rng.maybe(rng.random() < 0.93, 0.02),
            *timestamps,
            rng.maybe(rng.choice(ANCHOR_TIMES[:3])),
        )
        for _ in range(rng.choice([1, 1, 1, 2]))
    ]


def _make_boundary_hits() -> list[tuple]:
    """Build a hit alone in its minute and a late-arriving, unrated hit that ends at its start."""
    minute = datetime(2024, 3, 5, 9, 0)
    half_minute = timedelta(seconds=30)
    on_time_span = (minute, minute + half_minute)
    late_span = (minute - half_minute, minute)
    return [
        (900, 0, 0, True, *on_time_span, *on_time_span, ANCHOR_TIMES[0]),
        (901, 0, 0, True, *late_span, *late_span, ANCHOR_TIMES[2]),
    ]


def _make_audience(rng: _RandomDataGenerator) -> list[tuple]:
    seconds = [0] * 15 + [30, 0.25]
    return [
        (
            rng.spelled([territory]),
            rng.spelled([channel]),
            rng.maybe(
                anchor + timedelta(minutes=minute, seconds=rng.choice(seconds)), 0.01
            ),
            rng.measure(),
            rng.measure(),
            rng.measure(),
            rng.maybe(anchor.date()),
        )
        for territory in PLACES[:2]
        for channel in CHANNELS[:3]
        for anchor in ANCHOR_TIMES
        for minute in range(-2, 30)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2]) + (channel == "Kite"))
    ]


def _make_rating_file(rng: _RandomDataGenerator, file_index: int) -> tuple:
    def make_line() -> str:
        minute = rng.moment()
        day = f"{minute:%Y-%m-%d}"
        numbers = [
            "7",
            " 1,234.56785 ",
            "-0.00005",
            "5%",
            "#N/A",
            "",
            "1e3",
            "9" * 15,
            ".5",
        ]
        fields = [
            "1",
            rng.spelled([*PLACES, *PLACES, " "]),
            rng.spelled(CHANNELS),
            rng.choice([day] * 6 + [f" {day} ", "2023-02-29", "2024-3-9"]),
            rng.choice([f"{minute:%H:%M}"] * 6 + [f"{minute:%H:%M} ", "24:00", "7:05"]),
            *(rng.choice(numbers) for _ in range(3)),
        ]
        escaped = [
            (field or "").replace("\\", "\\\\").replace('"', '\\"') for field in fields
        ]
        line = ",".join(f'"{field}"' for field in escaped)
        return rng.choice(
            [line] * 12 + ["", line[:-1], line + ',"x"', "junk", line + "\r"]
        )

    text = rng.choice(["\n", "\r\n"]).join(make_line() for _ in range(60))
    paths = [
        "a.txt",
        "B.TXT",
        "day=1/c d.txt",
        "_e/.f+g%41.txt",
        "é:[1]*.txt",
        "h.txt",
        "i.log",
    ]
    return f"output/{paths[file_index]}", rng.choice(ANCHOR_TIMES[:2]), text.encode()
