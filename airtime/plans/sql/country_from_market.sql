-- Extracted hits that find a rating under their country, and under their market's name.
-- uses: extract_detections
WITH rated AS (
    SELECT client_id, lower(rtrim(country, ' ')) AS old_country, lower(rtrim(market, ' ')) AS new_country,
           (SELECT list(DISTINCT lower(rtrim(territory, ' '))) FROM audience_minutes
            WHERE lower(rtrim(channel, ' ')) = lower(rtrim(media, ' '))
              AND event_minute BETWEEN date_trunc('minute', local_start) AND date_trunc('minute', local_stop)
           ) AS territories
    FROM extract_detections
)
SELECT client_id, old_country, new_country AS country, count(*) AS detections,
       count(*) FILTER (list_contains(territories, old_country)) AS rated_before,
       count(*) FILTER (list_contains(territories, new_country)) AS rated_after
FROM rated
GROUP BY ALL
