"""Load metadata stored in a table's notes: which clients were loaded, and under which rules.

Each load commits one entry per client, or one for all clients, atomically with its rows. Later jobs
read this metadata to resume a run and to keep updates consistent with how the table was loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from airtime.functions.labels import STANDARD_RULES
from airtime.operators.assets import approved_only
from airtime.operators.overlaps import SHARED_RULE, OverlapRule
from airtime.sources.catalog import Sources
from airtime.sources.store import Table, TableVersion

_PREFIX, _EVERYONE = "load:", "all"


@dataclass(frozen=True)
class Scope:
    """The clients, overlap rule, asset filter and (for reports) channels used to load a table."""

    clients: list[int] | None = None
    overlaps: OverlapRule = SHARED_RULE
    approved: bool = False
    channels: list[str] | None = None

    def narrow(self, sources: Sources) -> Sources:
        """Filter the sources to approved assets if the scope requires it."""
        return approved_only(sources) if self.approved else sources


def build_load_metadata(clients: list[int] | None, **properties) -> dict[str, dict]:
    """Build the metadata that a load commits with its rows."""
    client_keys = [_EVERYONE] if clients is None else clients
    return {
        f"{_PREFIX}{client_key}": {"clients": clients, **properties}
        for client_key in client_keys
    }


def read_load_metadata(version: TableVersion) -> dict[str, dict]:
    """Return the metadata of the latest all-client load and of any per-client loads since."""
    entries = version.notes.items()
    return {
        key.removeprefix(_PREFIX): entry
        for key, entry in entries
        if key.startswith(_PREFIX)
    }


def merge_load_metadata(*versions: TableVersion, **overrides) -> dict[str, dict]:
    """Merge the versions' load metadata and apply ``overrides``. Later versions take precedence."""
    loads = {
        client_key: entry
        for version in versions
        for client_key, entry in read_load_metadata(version).items()
    }
    return {
        f"{_PREFIX}{client_key}": entry | overrides
        for client_key, entry in loads.items()
    }


def last_load_metadata(version: TableVersion, client: int | str) -> dict:
    """Return the metadata of the latest load that covered a client, or an empty dict if none did."""
    loads = read_load_metadata(version)
    return loads.get(str(client), loads.get(_EVERYONE, {}))


def get_merge_scope(table: Table) -> Scope:
    """Return the scope that a merge into the table must preserve.

    Raises ``ValueError`` if the table was loaded under mixed rules or custom label rules.
    """
    loads = read_load_metadata(table.latest())
    if not loads:
        return Scope()
    clients = None if _EVERYONE in loads else sorted(map(int, loads))
    first_scope, *other_scopes = (
        Scope(
            clients,
            OverlapRule(**entry.get("overlaps", {})),
            entry.get("approved", False),
            entry.get("channels"),
        )
        for entry in loads.values()
    )
    custom_label_rules = {entry.get("labels") for entry in loads.values()} - {
        None,
        repr(STANDARD_RULES),
    }
    if custom_label_rules or any(scope != first_scope for scope in other_scopes):
        raise ValueError(
            f"{table.folder.path} was loaded under mixed or custom rules; reload it"
        )
    return first_scope
