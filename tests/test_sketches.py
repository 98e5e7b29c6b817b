"""Test that approximate queries match exact results within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from airtime import plain_sql
from airtime.analytics import queries
from tests.comparison import run_sql


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy_folder, data_dir) -> str:
    return messy_folder if request.param == "messy" else str(data_dir / "sf0.1")


def index_by_key(table, num_key_columns: int) -> dict[tuple, tuple]:
    rows = [tuple(row.values()) for row in table.to_pylist()]
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert 0 < len(rows_by_key) == len(rows)
    return rows_by_key


def test_approx_distinct_assets(spark, folder):
    statement = """-- uses: extract_detections
        SELECT client_id, 2 - bit_count(grouping(place, day)), place, day,
               count(*), count(DISTINCT asset_id)
        FROM (SELECT *, lower(rtrim(market)) AS place, local_start::DATE AS day
              FROM extract_detections)
        GROUP BY client_id, ROLLUP (place, day)"""
    exact = index_by_key(run_sql(plain_sql.prepend_ctes(statement), folder), 4)
    estimates = index_by_key(queries.approx_distinct_assets(spark, folder).toArrow(), 4)
    assert estimates.keys() == exact.keys()
    for key, (detections, assets) in exact.items():
        assert estimates[key] == (detections, pytest.approx(assets, rel=0.03, abs=1))


def test_approx_audience_quantiles(spark, folder):
    statement = """
        SELECT lower(rtrim(territory)), hour(event_minute), list_sort(list(average_audience))
        FROM audience_minutes WHERE territory IS NOT NULL AND event_minute IS NOT NULL
        AND average_audience >= 0 GROUP BY 1, 2"""
    exact = index_by_key(run_sql(statement, folder), 2)
    estimates = index_by_key(
        queries.approx_audience_quantiles(spark, folder).toArrow(), 2
    )
    assert estimates.keys() == exact.keys()
    for key, (audiences,) in exact.items():
        count, *quantiles = estimates[key]
        assert count == len(audiences)
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            low_rank, high_rank = (
                np.searchsorted(audiences, value, side) for side in ("left", "right")
            )
            assert low_rank < high_rank
            assert low_rank <= (fraction + 0.001) * count + 1
            assert high_rank >= (fraction - 0.001) * count - 1


def test_approx_most_aired_assets(spark, folder):
    statement = """
        SELECT market_id, asset_id, (sum(count(*)) OVER (PARTITION BY market_id))::BIGINT, count(*)
        FROM hits JOIN media_sources USING (media_id)
        WHERE visible AND asset_id IS NOT NULL AND market_id IS NOT NULL GROUP BY 1, 2"""
    exact = index_by_key(run_sql(statement, folder), 2)
    estimates = index_by_key(
        queries.approx_most_aired_assets(spark, folder).toArrow(), 2
    )
    assert estimates.keys() >= {
        key for key, (total, hits) in exact.items() if hits >= 0.005 * total
    }
    for key, estimate in estimates.items():
        total, hits = exact[key]
        assert hits >= 0.0025 * total
        assert estimate == (total, pytest.approx(hits, abs=0.0025 * total))
