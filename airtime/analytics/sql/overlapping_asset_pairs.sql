-- Pairs of assets that run on one feed at the same time.
-- uses: distinct_airings
WITH owned AS (
    SELECT * FROM distinct_airings LEFT JOIN source_assets USING (asset_id) LEFT JOIN hit_params USING (params_id)
)
SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, a.client_id AS client_a, b.client_id AS client_b,
       count(*) AS overlap_count, count(DISTINCT a.media_id) AS feeds,
       sum(epoch_us(least(a.utc_stop, b.utc_stop)) - epoch_us(greatest(a.utc_start, b.utc_start)))
           / 1e6 AS overlap_seconds
FROM owned a
JOIN owned b ON a.media_id = b.media_id AND a.asset_id < b.asset_id
            AND a.utc_start < b.utc_stop AND b.utc_start < a.utc_stop
GROUP BY ALL
