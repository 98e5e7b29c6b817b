-- Market and channel names that the maps lack or leave without a target.
-- uses: extract_detections
WITH used AS (
    SELECT 'market' AS kind, lower(rtrim(market, ' ')) AS name, * FROM extract_detections
    UNION ALL
    SELECT 'channel', lower(rtrim(media, ' ')), * FROM extract_detections
), mapped AS (
    SELECT kind, lower(rtrim(detection_name, ' ')) AS name,
           CASE WHEN max(display_name) IS NULL THEN 'no_display_name'
                WHEN max(audience_name) IS NULL THEN 'no_audience_name' ELSE 'fine' END AS state
    FROM (SELECT 'market' AS kind, * FROM country_map UNION ALL SELECT 'channel', * FROM channel_map)
    GROUP BY 1, 2
)
SELECT kind, name, coalesce(state, 'unmapped') AS problem, count(*) AS detections,
       count(DISTINCT media_id) AS feeds, count(DISTINCT client_id) AS clients,
       min(local_start) AS first_seen, max(local_start) AS last_seen
FROM used LEFT JOIN mapped USING (kind, name)
WHERE state IS DISTINCT FROM 'fine'
GROUP BY ALL
