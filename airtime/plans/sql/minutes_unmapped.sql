-- Aired minutes rated by the monitored market and channel names.
-- uses: enrich_detections
WITH claimed AS (
    SELECT *, unnest(generate_series(date_trunc('minute', local_start),
                                     local_start::DATE + local_stop::TIME, INTERVAL 1 MINUTE)) AS slot
    FROM enrich_detections
)
SELECT client_id, hit_id, asset_id, market, claimed.channel, slot AS event_minute,
       CASE WHEN date_diff('minute', local_start, local_stop) = 0
                THEN second(local_stop) - second(local_start)
            WHEN rating.event_minute IS NULL THEN 60
            WHEN local_stop < slot + INTERVAL 1 MINUTE THEN second(local_stop)
            WHEN slot <= local_start THEN 60 - second(local_start)
            ELSE 60 END AS detection_seconds,
       average_audience, tv_rating, share, event_date
FROM claimed
LEFT JOIN audience_minutes rating
    ON rating.event_minute = slot
   AND lower(rtrim(rating.territory, ' ')) = lower(rtrim(market, ' '))
   AND lower(rtrim(rating.channel, ' ')) = lower(rtrim(claimed.channel, ' '))
