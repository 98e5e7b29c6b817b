-- Visible hits with their owner, feed, market and region. The load time is left out.
SELECT hit_id, client_id, params_id, asset_id, media_id, country, market, region, media,
       local_start, local_stop, utc_start, utc_stop
FROM hits
JOIN source_assets USING (asset_id)
JOIN hit_params USING (params_id)
JOIN media_sources USING (media_id)
JOIN markets USING (market_id)
WHERE visible AND client_id IS NOT NULL AND region_id IS NOT NULL
