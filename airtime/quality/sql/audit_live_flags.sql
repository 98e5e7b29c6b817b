-- Detections per client by why they are or aren't live.
-- uses: enrich_detections
SELECT client_id,
       CASE WHEN is_live = 'LIVE' THEN 'live'
            WHEN source_start IS NULL OR source_stop IS NULL THEN 'no_session'
            WHEN utc_start IS NULL OR utc_stop IS NULL THEN 'no_air_time'
            WHEN utc_start >= source_stop THEN 'replay'
            WHEN utc_stop <= source_start THEN 'before_session'
            WHEN utc_start <= source_start THEN 'starts_too_early'
            WHEN utc_stop >= source_stop + INTERVAL 5 SECOND THEN 'runs_too_long' END AS reason,
       count(*) AS detections, count(DISTINCT asset_id) AS assets
FROM enrich_detections
GROUP BY ALL
