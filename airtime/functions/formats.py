"""Provider date and time formats, such as ``dd/MM/yyyy`` or ``HH:mm:ss``.

``yyyy`` matches four digits; ``MM``, ``dd``, ``HH``, ``mm`` and ``ss`` match two; ``M``, ``d`` and
``H`` match one or two. Any character other than an ASCII letter or digit is a literal.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

ISO_DATE, ISO_MINUTE = "yyyy-MM-dd", "HH:mm"

# Regex for each field. Invalid calendar dates are rejected later by the cast.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    "HH": r"[01]\d|2[0-3]",
    "H": r"[01]?\d|2[0-3]",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
_TOKEN_PATTERN = re.compile(r"([A-Za-z0-9])\1*|.", re.DOTALL)


@dataclass(frozen=True)
class DateTimeFormat:
    """A validated sequence of field and separator tokens. Fields are keyed by pattern letter."""

    tokens: tuple[str, ...]

    @property
    def has_seconds(self) -> bool:
        """Whether the format includes a seconds field."""
        return "ss" in self.tokens

    @property
    def pattern(self) -> str:
        """A Java regular expression that matches this format, with a named group per field."""
        return "".join(
            (
                f"(?<{token[0]}>{_FIELD_PATTERNS[token]})"
                if token in _FIELD_PATTERNS
                else rf"\x{{{ord(token):x}}}"
            )
            for token in self.tokens
        )

    def write(self, **fields: int) -> str:
        """Format field values, keyed by pattern letter, as a string."""
        return "".join(
            f"{fields[token[0]]:0{len(token)}d}" if token in _FIELD_PATTERNS else token
            for token in self.tokens
        )


def date_format(fmt: str) -> DateTimeFormat:
    """Parse a format string with year, month and day fields."""
    return _parse_format(fmt, "Mdy")


def time_format(fmt: str) -> DateTimeFormat:
    """Parse a format string with hour and minute fields and optional seconds."""
    return _parse_format(fmt, "Hm", "Hms")


def _parse_format(fmt: str, *field_sets: str) -> DateTimeFormat:
    tokens = tuple(match[0] for match in _TOKEN_PATTERN.finditer(fmt))
    fields = [token for token in tokens if token.isascii() and token.isalnum()]
    if unknown := [field for field in fields if field not in _FIELD_PATTERNS]:
        raise ValueError(f"the format {fmt!r} has the unknown field {unknown[0]!r}")
    if "".join(sorted(field[0] for field in fields)) not in field_sets:
        raise ValueError(
            f"the format {fmt!r} must have each of {', '.join(field_sets[0])} once"
        )
    if any(
        len(a + b) < 4 and {a, b} <= _FIELD_PATTERNS.keys() for a, b in pairwise(tokens)
    ):
        raise ValueError(
            f"the format {fmt!r} needs separators around fields of varying width"
        )
    return DateTimeFormat(tokens)
