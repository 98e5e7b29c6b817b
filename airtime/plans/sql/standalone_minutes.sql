-- The minutes that each detection claims on its own; is_half marks those of split detections.
-- uses: enrich_detections, split_at_midnight
WITH pieces AS (
    SELECT * EXCLUDE (segment_start, segment_stop)
             REPLACE (segment_start AS local_start, segment_stop AS local_stop), true AS is_half
    FROM split_at_midnight
    UNION ALL
    SELECT *, false FROM enrich_detections WHERE local_stop::DATE - local_start::DATE <> 1
), claimed AS (
    SELECT *, unnest(generate_series(date_trunc('minute', local_start),
                                     local_start::DATE + local_stop::TIME, INTERVAL 1 MINUTE)) AS slot
    FROM pieces
)
SELECT client_id, hit_id, asset_id, country, place.display_name AS market, region,
       feed.display_name AS channel, local_start, local_stop, utc_start, utc_stop,
       sport, discipline, event, medal_ceremony, source_start, source_stop, is_prime, is_live,
       slot AS event_minute,
       CASE WHEN date_diff('minute', local_start, local_stop) = 0
                THEN second(local_stop) - second(local_start)
            WHEN rating.event_minute IS NULL THEN 60
            WHEN local_stop < slot + INTERVAL 1 MINUTE THEN second(local_stop)
            WHEN slot <= local_start THEN 60 - second(local_start)
            ELSE 60 END AS detection_seconds,
       average_audience, tv_rating, share, event_date, is_half
FROM claimed
LEFT JOIN country_map place ON lower(rtrim(place.detection_name, ' ')) = lower(rtrim(market, ' '))
LEFT JOIN channel_map feed ON lower(rtrim(feed.detection_name, ' ')) = lower(rtrim(claimed.channel, ' '))
LEFT JOIN audience_minutes rating
    ON rating.event_minute = slot
   AND lower(rtrim(rating.territory, ' ')) = lower(rtrim(place.audience_name, ' '))
   AND lower(rtrim(rating.channel, ' ')) = lower(rtrim(feed.audience_name, ' '))
