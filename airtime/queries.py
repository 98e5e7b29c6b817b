"""Registry of ready-to-run queries by name. Each takes a session and a folder of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtime.analytics import queries as analytics
from airtime.models import queries as models
from airtime.plans import queries as plans
from airtime.quality import queries as quality
from airtime.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, quality, analytics, streaming, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query) and query.__module__ == module.__name__
    if not name.startswith("_")
}
