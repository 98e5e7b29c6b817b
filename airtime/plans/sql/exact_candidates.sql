-- Every minute that a detection overlaps, with its true seconds there.
-- uses: enrich_detections
WITH claimed AS (
    SELECT *, unnest(range(date_trunc('minute', local_start), local_stop, INTERVAL 1 MINUTE)) AS slot
    FROM enrich_detections WHERE local_start < local_stop
)
SELECT place.display_name AS market, feed.display_name AS channel, slot AS event_minute,
       client_id, hit_id, asset_id, sport, local_start, utc_start,
       (date_diff('microsecond', greatest(local_start, slot), least(local_stop, slot + INTERVAL 1 MINUTE))
           * 0.000001)::DECIMAL(9, 6) AS aired_seconds,
       average_audience, share
FROM claimed
LEFT JOIN country_map place ON lower(rtrim(place.detection_name, ' ')) = lower(rtrim(claimed.market, ' '))
LEFT JOIN channel_map feed ON lower(rtrim(feed.detection_name, ' ')) = lower(rtrim(claimed.channel, ' '))
LEFT JOIN audience_minutes rating
    ON rating.event_minute = slot
   AND lower(rtrim(rating.territory, ' ')) = lower(rtrim(place.audience_name, ' '))
   AND lower(rtrim(rating.channel, ' ')) = lower(rtrim(feed.audience_name, ' '))
