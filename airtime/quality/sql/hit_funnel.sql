-- Hit rows per owning client and the first stage at which they drop out.
-- uses: load_assets, stage_minutes, build_minute_fact, labelled_minutes
SELECT client_id,
       CASE WHEN visible IS NOT TRUE THEN 'hidden'
            WHEN client_id IS NULL THEN 'no_client'
            WHEN region_id IS NULL THEN 'no_geography'
            WHEN described IS NULL THEN 'no_metadata'
            WHEN staged IS NULL THEN 'no_minutes'
            WHEN won IS NULL THEN 'displaced'
            WHEN labelled IS NULL THEN 'no_label'
            ELSE 'reported' END AS fate,
       count(*) AS hits
FROM hits
LEFT JOIN source_assets USING (asset_id)
LEFT JOIN hit_params USING (params_id)
LEFT JOIN media_sources USING (media_id)
LEFT JOIN markets USING (market_id)
LEFT JOIN (SELECT asset_id, true AS described FROM load_assets) USING (asset_id)
LEFT JOIN (SELECT DISTINCT client_id, hit_id, true AS staged FROM stage_minutes) USING (client_id, hit_id)
LEFT JOIN (SELECT DISTINCT client_id, hit_id, true AS won FROM build_minute_fact) USING (client_id, hit_id)
LEFT JOIN (SELECT DISTINCT client_id, hit_id, true AS labelled FROM labelled_minutes) USING (client_id, hit_id)
GROUP BY ALL
