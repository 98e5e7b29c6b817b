"""The control strings that mark turns and attachments, and how texts are kept from forging them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that would start a control string is escaped as a numeric reference, e.g. ``&#91;``.
_CHAR_REF_PREFIX = "&#"
_CHAR_REF_ALPHABET = set("&#;0123456789")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a conversation as text.

    ``turns`` maps each role to its opening and closing markers. For any other role, the role name
    is written between the first two strings of ``other_turn``. The loss mask covers the text of
    ``trained_roles``.
    """

    begin: str = "<s>"
    turns: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_turn: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    image: str = "[IMAGE]"
    audio: str = "[AUDIO]"
    document: str = "[DOCUMENT]"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        forbidden_chars = _CHAR_REF_ALPHABET.union(
            *(control[1:] for control in self.controls)
        )
        has_prefix_conflict = any(
            a.startswith(b) for a, b in permutations(self.controls, 2)
        )
        if (
            has_prefix_conflict
            or first_chars & forbidden_chars
            or any("&" in control for control in self.controls)
        ):
            raise ValueError(
                "control strings must differ from each other's starts, hold no '&', and begin "
                "with a character that occurs nowhere else in them or in a numeric reference"
            )

    @property
    def placeholders(self) -> list[str]:
        """The control strings that stand for attachments."""
        return [self.image, self.audio, self.document]

    @property
    def controls(self) -> list[str]:
        """All control strings."""
        markers = [marker for pair in self.turns.values() for marker in pair]
        return [self.begin, *markers, *self.other_turn, *self.placeholders]

    def escape(self, text: Column) -> Column:
        """Escape control strings, including trailing prefixes that appended text could complete.

        Only the first character of each match is replaced, so code and markup stay readable.
        """
        reserved = [_CHAR_REF_PREFIX, *self.controls]
        for first_char in dict.fromkeys(literal[0] for literal in reserved):
            tails = [literal[1:] for literal in reserved if literal[0] == first_char]
            partial_tails = sorted(
                {tail[:length] for tail in tails for length in range(len(tail))}
            )
            pattern = rf"{re.escape(first_char)}(?={_build_alternation(tails)}|(?:{_build_alternation(partial_tails)})\z)"
            text = F.regexp_replace(text, pattern, _to_char_ref(first_char))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`. Also works on a concatenation of escaped texts."""
        for first_char in dict.fromkeys(
            literal[0] for literal in [*self.controls, _CHAR_REF_PREFIX]
        ):
            text = F.replace(text, F.lit(_to_char_ref(first_char)), F.lit(first_char))
        return text

    def opening(self, role: Column) -> Column:
        """Return the opening marker for a turn with the given role."""
        role_prefix, role_suffix, _ = map(F.lit, self.other_turn)
        role_cases = (
            F.when(role == name, opener) for name, (opener, _) in self.turns.items()
        )
        return F.coalesce(
            *role_cases, F.concat(role_prefix, self.escape(role), role_suffix)
        )

    def closing(self, role: Column) -> Column:
        """Return the closing marker for a turn with the given role."""
        role_cases = (
            F.when(role == name, closer) for name, (_, closer) in self.turns.items()
        )
        return F.coalesce(*role_cases, F.lit(self.other_turn[-1]))

    def between_controls(self, formatted: Column) -> Column:
        """The runs of ordinary text in formatted turns: one more than there are control strings."""
        return _split_on_literals(formatted, self.controls)

    def controls_in(self, formatted: Column) -> Column:
        """The control strings in formatted turns, in their order."""
        return F.regexp_extract_all(
            formatted, F.lit(_build_alternation(self.controls)), 0
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into each turn's ``role`` and ``text``, dropping placeholders."""
        other_opener, role_suffix, other_closer = self.other_turn
        for control in (self.begin, *self.placeholders):
            formatted = F.replace(formatted, F.lit(control))
        turns = _split_on_literals(
            formatted, [other_closer, *(closer for _, closer in self.turns.values())]
        )

        def parse_turn(turn: Column) -> Column:
            def strip_prefix(prefix: str, text: Column = turn) -> Column:
                return F.substr(text, F.lit(len(prefix) + 1))

            role_cases = [
                (turn.startswith(opener), name, opener)
                for name, (opener, _) in role_markers
            ]
            other_role = self.unescape(
                strip_prefix(other_opener, F.substring_index(turn, role_suffix, 1))
            )
            role = F.coalesce(
                *(F.when(matches, name) for matches, name, _ in role_cases), other_role
            )
            text_cases = (
                F.when(matches, strip_prefix(opener))
                for matches, _, opener in role_cases
            )
            text = F.coalesce(*text_cases, F.substring_index(turn, role_suffix, -1))
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        role_markers = self.turns.items()
        return F.transform(F.array_remove(turns, ""), parse_turn)


def _to_char_ref(character: str) -> str:
    return f"{_CHAR_REF_PREFIX}{ord(character)};"


def _build_alternation(literals: Iterable[str]) -> str:
    return "|".join(map(re.escape, literals))


def _split_on_literals(text: Column, separators: list[str]) -> Column:
    """Normalize all separators to one and split on it: much faster than a regex alternation."""
    for separator in separators[1:]:
        text = F.replace(text, F.lit(separator), F.lit(separators[0]))
    return F.split(text, re.escape(separators[0]))
