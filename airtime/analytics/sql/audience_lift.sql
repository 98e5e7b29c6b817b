-- Mean audience per series and hour of day, with and without footage on air.
-- uses: audience_series, extract_detections
WITH spans AS (
    SELECT lower(rtrim(place.audience_name, ' ')) AS territory, lower(rtrim(feed.audience_name, ' ')) AS channel,
           local_start, local_stop
    FROM extract_detections
    JOIN country_map place ON lower(rtrim(place.detection_name, ' ')) = lower(rtrim(market, ' '))
    JOIN channel_map feed ON lower(rtrim(feed.detection_name, ' ')) = lower(rtrim(media, ' '))
    WHERE local_start < local_stop
), marked AS (
    SELECT *, EXISTS (
               SELECT 1 FROM spans
               WHERE spans.territory = s.territory AND spans.channel = s.channel
                 AND local_start < event_minute + INTERVAL 1 MINUTE AND local_stop > event_minute) AS on_air
    FROM audience_series s
)
SELECT territory, channel, hour(event_minute)::INT AS hour,
       count(*) FILTER (on_air) AS on_minutes, count(*) FILTER (NOT on_air) AS off_minutes,
       avg(audience) FILTER (on_air) AS on_avg, avg(audience) FILTER (NOT on_air) AS off_avg,
       on_avg / nullif(off_avg, 0) AS lift
FROM marked
GROUP BY 1, 2, 3
