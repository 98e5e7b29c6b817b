"""Row-by-row reference implementation of the load outcomes for delivered records."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal


def strictly(text: str | None, form: str) -> datetime | None:
    """Parse space-trimmed text if it exactly matches a ``strftime`` format, else return None."""
    text = (text or "").strip(" ")
    try:
        parsed = datetime.strptime(text, form)
    except ValueError:
        return None
    return (
        parsed
        if parsed.strftime(form.replace("%Y", f"{parsed.year:04}")) == text
        else None
    )


def outcomes_by_brute_force(
    records: list[tuple],
    formats: dict[int, tuple],
    modified_times: dict[str, datetime],
    existing_rows: list[dict],
) -> list[tuple]:
    """Return the expected outcome row for each record.

    A record holds the provider, file path, record number, eight fields and any malformed line.
    """
    outcomes, latest_ranks = {}, {}
    for provider, path, number, _, territory, channel, *raw_fields, bad_line in records:
        day, time_of_day = map(strictly, raw_fields, formats[provider])
        has_names = all((name or "").strip(" ") for name in (territory, channel))
        checks = dict(
            malformed=not bad_line,
            no_name=has_names,
            bad_date=day,
            bad_time=time_of_day,
        )
        if failed_checks := [reason for reason, passed in checks.items() if not passed]:
            outcomes[path, number, provider] = [failed_checks[0], *[None] * 7]
            continue
        minute = datetime.combine(day.date(), time_of_day.time())
        rating = [
            territory,
            channel,
            minute,
            *map(_parse_measure, raw_fields[2:]),
            day.date(),
        ]
        outcomes[path, number, provider] = ["superseded", *rating]
        rank = (modified_times[path], path, number, provider)
        key = _normalize_key(*rating[:3])
        latest_ranks[key] = max(rank, latest_ranks.get(key, rank))
    existing_keys = {
        _normalize_key(row["territory"], row["channel"], row["event_minute"])
        for row in existing_rows
    }
    for key, rank in latest_ranks.items():
        outcomes[rank[1:]][0] = "updated" if key in existing_keys else "inserted"
    return [(*record_id, *outcomes[record_id]) for record_id in sorted(outcomes)]


def _normalize_key(
    territory: str | None, channel: str | None, minute: datetime | None
) -> tuple:
    return *((name or "").rstrip(" ").lower() for name in (territory, channel)), minute


def _parse_measure(text: str | None) -> Decimal | None:
    digits = (text or "").strip(" ").replace(",", "")
    if not re.fullmatch(r"-?\d{1,14}(\.\d+)?", digits, re.ASCII):
        return None
    return Decimal(digits).quantize(Decimal("0.0001"), ROUND_HALF_UP)
