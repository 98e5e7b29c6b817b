"""Parse client IDs and filter a job's data by client."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A client ID, an iterable of IDs, or None for all clients. IDs may be strings.
Clients = int | str | Iterable[int | str] | None


def client_ids(clients: Clients) -> list[int] | None:
    """Return the validated client IDs in input order, or ``None`` for all clients."""
    if clients is None:
        return None
    is_collection = isinstance(clients, Iterable) and not isinstance(
        clients, (str, bytes)
    )
    ids = [
        _parse_client_id(value) for value in (clients if is_collection else [clients])
    ]
    if len(set(ids)) < len(ids):
        raise ValueError(f"a client is listed twice: {ids}")
    return ids


def filter_by_clients(df: DataFrame, clients: Clients) -> DataFrame:
    """Filter to the selected clients. Rows with a null ``client_id`` are always dropped."""
    ids = client_ids(clients)
    client_col = F.col("client_id")
    return df.filter(client_col.isNotNull() if ids is None else client_col.isin(ids))


def _parse_client_id(value: int | str) -> int:
    text = str(value).strip()
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
        raise ValueError(f"a client id must be a 64-bit integer, not {value!r}")
    return int(text)
