"""Pivot manually entered key/value metadata into one wide row per asset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.clients import Clients, filter_by_clients
from airtime.functions.names import fold
from airtime.functions.parsing import parse_timestamp
from airtime.operators.ranking import first_row_per_key
from airtime.operators.sizing import prepare_lookup, broadcast_if_tiny
from airtime.sources.catalog import Sources

# Maps each metadata field that reports need to its asset column.
ASSET_FIELDS = {
    "sports": "sport",
    "disciplines": "discipline",
    "events": "event",
    "medal_ceremony": "medal_ceremony",
    "source_start": "source_start",
    "source_stop": "source_stop",
}
SESSION_TIMES = ("source_start", "source_stop")


def assets_with_client(sources: Sources) -> DataFrame:
    """Return the ``asset_id`` and ``client_id`` of every asset that has a client."""
    client_params = broadcast_if_tiny(filter_by_clients(sources["hit_params"], None))
    return (
        sources["source_assets"]
        .join(client_params, "params_id")
        .select("asset_id", "client_id")
    )


def with_owner(df: DataFrame, sources: Sources, clients: Clients = None) -> DataFrame:
    """Add the asset's parameter set, client and change time, dropping rows without a client."""
    client_params = broadcast_if_tiny(filter_by_clients(sources["hit_params"], clients))
    assets = sources["source_assets"]
    if clients is not None:
        assets = assets.join(client_params, "params_id", "left_semi")
    return df.join(assets, "asset_id").join(client_params, "params_id")


def extract_metadata_values(sources: Sources) -> DataFrame:
    """Return ``asset_id``, normalized ``field_name`` and ``input_value`` for known fields."""
    fields = sources["metadata_fields"].select(
        "field_id", fold("field_name").alias("field_name")
    )
    return (
        sources["metadata_values"]
        .join(broadcast_if_tiny(fields), "field_id")
        .drop("field_id")
    )


def pivot_metadata(metadata: DataFrame) -> DataFrame:
    """Pivot to one row per asset with any metadata, and one string column per ``ASSET_FIELDS`` key.

    If a field has several values, keep the greatest after normalization, breaking ties by the
    smallest raw value. Other fields only indicate that the asset has metadata, so their long
    values are nulled out before the shuffle.
    """
    field = F.col("field_name")
    value = F.col("input_value")
    is_asset_field = field.isin(*ASSET_FIELDS)
    pruned = metadata.select(
        "asset_id",
        F.when(is_asset_field, field).alias("field_name"),
        F.when(is_asset_field, value).alias("input_value"),
    )
    deduped = first_row_per_key(
        pruned, ["asset_id", "field_name"], [fold(value).desc(), value]
    )
    return deduped.groupBy("asset_id").agg(
        *(
            F.max(F.when(field == name, value)).alias(alias)
            for name, alias in ASSET_FIELDS.items()
        )
    )


def build_assets(sources: Sources, clients: Clients = None) -> DataFrame:
    """Return the clients' assets that have metadata, with owner, content and live session times."""
    metadata = extract_metadata_values(sources)
    if clients is not None:
        client_assets = prepare_lookup(
            filter_by_clients(assets_with_client(sources), clients), "owned-assets"
        )
        metadata = metadata.join(client_assets, "asset_id", "left_semi")
    pivoted = with_owner(pivot_metadata(metadata), sources, clients)
    metadata_cols = [
        parse_timestamp(name).alias(name) if name in SESSION_TIMES else name
        for name in ASSET_FIELDS.values()
    ]
    return pivoted.select(
        "asset_id", "client_id", "params_id", *metadata_cols, "last_changed_utc"
    )


def approved_only(
    sources: Sources, field: str = "approval_status", value: str = "approved"
) -> Sources:
    """Return the sources filtered to assets that were approved at least once."""
    approvals = extract_metadata_values(sources).filter(
        (F.col("field_name") == fold(F.lit(field)))
        & (fold("input_value") == fold(F.lit(value)))
    )
    approved_ids = approvals.select("asset_id").distinct()
    return sources.replacing(
        source_assets=sources["source_assets"].join(
            approved_ids, "asset_id", "left_semi"
        )
    )
