-- Airings, feeds, markets and seconds of every asset.
-- uses: load_assets, enrich_detections
WITH aired AS (
    SELECT DISTINCT asset_id, media_id, utc_start, utc_stop, market, is_live
    FROM enrich_detections WHERE utc_start < utc_stop
)
SELECT asset_id, client_id, sport, count(media_id) AS airings, count(*) FILTER (is_live = 'LIVE') AS live_airings,
       count(DISTINCT media_id) AS feeds, count(DISTINCT lower(rtrim(market, ' '))) AS markets,
       coalesce(sum(epoch_us(utc_stop) - epoch_us(utc_start)), 0) / 1e6 AS aired_seconds,
       min(utc_start) AS first_aired_utc, max(utc_stop) AS last_aired_utc
FROM load_assets LEFT JOIN aired USING (asset_id)
GROUP BY ALL
