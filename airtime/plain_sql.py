"""Reference implementations of the queries, in plain DuckDB SQL over the source tables.

The statements are in the ``sql`` folder next to each package's queries. They are written for
clarity, not speed, and the tests compare the Spark jobs against them. A statement declares its
dependencies with a ``-- uses: first, second`` line. A ``{{name}}`` placeholder inlines a whole
statement, which then reads any tables redefined by the enclosing ``WITH`` clause.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_CTE_NAME_PATTERN = re.compile(r"WITH (\w+) AS")


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str, predefined: Collection[str] = ()) -> str:
    """Return the full SQL for ``name``, omitting dependencies ``predefined`` in the outer scope."""
    return prepend_ctes(statement_files()[name].read_text(encoding="utf-8"), predefined)


def prepend_ctes(sql: str, predefined: Collection[str] = ()) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    ctes = {}

    def expand(body: str) -> str:
        for name in (
            name for line in _USES_PATTERN.findall(body) for name in line.split(", ")
        ):
            if name not in ctes and name not in predefined:
                ctes[name] = expand(statement_files()[name].read_text(encoding="utf-8"))
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: statement(match[1], _CTE_NAME_PATTERN.findall(body)), body
        )

    body = expand(sql)
    if not ctes:
        return body
    definitions = ",\n".join(f"{name} AS (\n{cte})" for name, cte in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"
