-- Each detection with the ratings of its country and channel within its floored span.
-- uses: enrich_detections
SELECT client_id, hit_id, asset_id, country, d.channel, local_start, local_stop, event_minute,
       CASE WHEN event_minute IS NULL OR date_diff('minute', local_start, local_stop) = 0
                THEN date_diff('second', local_start, local_stop)
            WHEN date_trunc('second', local_stop) < event_minute + INTERVAL 1 MINUTE THEN second(local_stop)
            WHEN event_minute = date_trunc('minute', local_start) THEN 60 - second(local_start)
            ELSE 60 END AS viewer_seconds,
       if(average_audience IS NULL, NULL, viewer_seconds) AS viewer_seconds_with_audience,
       average_audience, tv_rating, share, event_date
FROM enrich_detections d
LEFT JOIN audience_minutes rating
    ON lower(rtrim(rating.territory, ' ')) = lower(rtrim(country, ' '))
   AND lower(rtrim(rating.channel, ' ')) = lower(rtrim(d.channel, ' '))
   AND event_minute BETWEEN date_trunc('minute', local_start) AND date_trunc('minute', local_stop)
