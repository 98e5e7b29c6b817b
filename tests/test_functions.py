"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DecimalType, LongType

from airtime.clients import client_ids
from airtime.functions import clock, labels, parsing
from airtime.functions.measures import round_ratio
from airtime.functions.names import fold
from tests.tables import at, make_df


@pytest.fixture
def gives(spark):
    """Return a helper that asserts an expression maps each input to its expected output."""

    def check(expression, data_type: str, cases: dict) -> None:
        rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
        names = [f"c{index}" for index in range(len(rows[0]))]
        df = make_df(spark, rows, ", ".join(f"{name} {data_type}" for name in names))
        results = [
            row[0] for row in df.select(expression(*map(F.col, names))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return check


def test_fold_preserves_leading_spaces_accents_and_tabs(gives):
    gives(fold, "string", {" Ñ One  ": " ñ one", "A\t": "a\t", "  ": "", None: None})


def test_normalize_medal(gives):
    cases = {
        "yes": "Medal",
        "YES ": "Medal",
        "no": "Non-Medal",
        "": "Non-Medal",
        " ": "Non-Medal",
    }
    gives(
        labels.normalize_medal,
        "string",
        cases | {" yes": " yes", "maybe": "maybe", None: None},
    )


def test_prime_time_bounds_are_exclusive(gives):
    cases = {
        "19:00": "Non-Prime",
        "19:00:00.5": "Prime",
        "22:58:59": "Prime",
        "22:59": "Non-Prime",
    }
    timestamp_cases = {at(time): label for time, label in cases.items()}
    gives(labels.classify_prime, "timestamp_ntz", timestamp_cases | {None: "Non-Prime"})


def test_live_grace_period_applies_only_to_session_end(gives):
    session = (at("10:00"), at("11:00"))
    cases = {
        (at("10:00"), at("10:30"), *session): "OTHER",
        (at("10:01"), at("11:00:04.999"), *session): "LIVE",
        (at("10:01"), at("11:00:05"), *session): "OTHER",
        (at("10:01"), at("10:30"), at("10:00"), None): "OTHER",
    }
    gives(labels.classify_live, "timestamp_ntz", cases)


def test_floor_to_handles_dst_gap_and_pre_epoch_timestamps(gives):
    cases = {
        datetime(2024, 3, 10, 2, 30, 10): datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23, 59),
    }
    gives(lambda time: clock.floor_to(time, clock.MINUTE), "timestamp_ntz", cases)


def test_seconds_between_counts_second_boundaries(gives):
    dst_gap = (datetime(2024, 3, 10, 1, 59, 30), datetime(2024, 3, 10, 2, 0, 10))
    cases = {(at("00:00:00.9"), at("00:00:01.1")): 1, dst_gap: 40}
    gives(clock.seconds_between, "timestamp_ntz", cases)


def test_timestamp_parsing_is_strict(gives):
    invalid = [
        "",
        "2024-01-10",
        "2024-02-30 10:00:00",
        "2024-01-10 10:00:60",
        "2024-01-10 10:00:00+09:00",
        "2024-01-10 10:00:00.1234567",
        "2024-01-10 10:00:00\n",
    ]
    cases = {" 2024-01-10T10:00:00.5 ": at("10:00:00.5")} | dict.fromkeys(invalid)
    gives(parsing.parse_timestamp, "string", cases)


def test_date_and_time_of_day_parsing_is_strict(gives):
    bad_dates = dict.fromkeys(["2023-02-29", "2024-2-9", "0000-01-01", "2024"])
    gives(parsing.parse_date, "string", {" 2024-02-29": date(2024, 2, 29)} | bad_dates)
    bad_times = dict.fromkeys(["24:00", "7:05", "10:00:00", ""])
    last_minute = {"23:59 ": timedelta(hours=23, minutes=59)}
    gives(parsing.parse_time_of_day, "string", last_minute | bad_times)


def test_parse_as_truncates_toward_zero_and_does_not_coerce_booleans(gives):
    invalid = dict.fromkeys(["true", "1,000", "1e3", "+1", "1.", "٣", "9" * 19])
    truncated = {"1.9": 1, " -1.9": -1}
    gives(
        lambda text: parsing.parse_as(text, LongType()), "string", truncated | invalid
    )
    percent = {"2.999": Decimal("2.99"), "0" * 50 + "7": Decimal(7), "9" * 17: None}
    gives(lambda text: parsing.parse_as(text, DecimalType(18, 2)), "string", percent)
    gives(
        lambda text: parsing.parse_as(text, BooleanType()),
        "string",
        {"TRUE": True, "1": None},
    )


def test_truncation_can_be_disabled(gives):
    def parse_exact(text):
        return parsing.parse_as(text, DecimalType(9, 1), allow_truncation=False)

    gives(parse_exact, "string", {"1.500": Decimal("1.5"), "1.51": None, "1.": None})


def test_parse_as_rejects_unsupported_types(spark):
    with pytest.raises(TypeError):
        parsing.parse_as(F.col("text"), BinaryType())


def test_ratios_round_half_away_from_zero(gives):
    decimals = {
        (Decimal("2.01"), 2): Decimal("1.01"),
        (Decimal("-2.01"), 2): Decimal("-1.01"),
        (Decimal("1004.9999"), 1000): Decimal("1.00"),
        (1, 0): None,
    }
    gives(
        lambda total, count: round_ratio(total, count.cast("bigint")),
        "decimal(38,4)",
        decimals,
    )


def test_client_ids_accepts_strings():
    assert client_ids(" 41000") == [41000]
    assert client_ids([3, "-2"]) == [3, -2]
    assert client_ids(None) is None


@pytest.mark.parametrize(
    "refused", ["", "4x", "1.0", "1_000", "٣", 1.5, True, 2**63, [1, "1"]]
)
def test_client_ids_rejects_invalid_values(refused):
    with pytest.raises(ValueError):
        client_ids(refused)
