-- Distinct overlaps between hits and the 60 seconds that each rating covers.
-- uses: extract_detections
WITH aired AS (
    SELECT client_id, hit_id, local_start, local_stop,
           lower(rtrim(place.audience_name, ' ')) AS territory, lower(rtrim(feed.audience_name, ' ')) AS channel
    FROM extract_detections
    JOIN country_map place ON lower(rtrim(place.detection_name, ' ')) = lower(rtrim(market, ' '))
    JOIN channel_map feed ON lower(rtrim(feed.detection_name, ' ')) = lower(rtrim(media, ' '))
    WHERE local_start < local_stop
)
SELECT DISTINCT client_id, hit_id, aired.territory, aired.channel, event_minute, average_audience,
       (date_diff('microsecond', greatest(local_start, event_minute),
                  least(local_stop, event_minute + INTERVAL 1 MINUTE)) * 0.000001)::DECIMAL(9, 6) AS aired_seconds
FROM aired
JOIN audience_minutes rating
    ON lower(rtrim(rating.territory, ' ')) = aired.territory AND lower(rtrim(rating.channel, ' ')) = aired.channel
   AND local_start < event_minute + INTERVAL 1 MINUTE AND event_minute < local_stop
