-- A minute fact by country from rated minutes, or clock minutes for detections without any.
-- uses: audience_interval_join
WITH claimed AS (
    SELECT * REPLACE (unnest(if(event_minute IS NOT NULL, [event_minute],
               generate_series(date_trunc('minute', local_start),
                               local_start::DATE + local_stop::TIME, INTERVAL 1 MINUTE))) AS event_minute)
    FROM audience_interval_join
    WHERE date_trunc('minute', local_start)::TIME <= local_stop::TIME
)
SELECT client_id, hit_id, asset_id, country, channel, local_start, local_stop, event_minute,
       CASE WHEN date_diff('minute', local_start, local_stop) = 0
                THEN second(local_stop) - second(local_start)
            WHEN date_trunc('second', local_stop) < event_minute + INTERVAL 1 MINUTE THEN second(local_stop)
            WHEN event_minute = date_trunc('minute', local_start) THEN 60 - second(local_start)
            ELSE 60 END AS detection_seconds,
       average_audience, tv_rating, share, event_date
FROM claimed
QUALIFY local_stop <> event_minute AND 1 = row_number() OVER (
    PARTITION BY lower(rtrim(country, ' ')), lower(rtrim(channel, ' ')), event_minute
    ORDER BY detection_seconds DESC, local_stop = event_minute, client_id, hit_id, asset_id,
             average_audience, channel, country, event_date, local_start, local_stop, share, tv_rating)
