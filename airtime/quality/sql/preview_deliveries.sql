-- The ratings that the deliveries would add, confirm or revise, per channel and day.
-- uses: newest_deliveries
WITH compared AS (
    SELECT lower(rtrim(d.territory, ' ')) AS territory, lower(rtrim(d.channel, ' ')) AS channel, d.event_minute,
           count(s.event_minute) AS stored,
           count(s.event_minute) FILTER (s.average_audience IS DISTINCT FROM d.average_audience) AS differing,
           max(abs(d.average_audience - s.average_audience)) AS revision
    FROM newest_deliveries d
    LEFT JOIN audience_minutes s
        ON s.event_minute = d.event_minute
       AND lower(rtrim(s.territory, ' ')) = lower(rtrim(d.territory, ' '))
       AND lower(rtrim(s.channel, ' ')) = lower(rtrim(d.channel, ' '))
    GROUP BY 1, 2, 3
)
SELECT territory, channel, event_minute::DATE AS day, count(*) FILTER (stored = 0) AS new_ratings,
       count(*) FILTER (stored > 0 AND differing = 0) AS confirmed, count(*) FILTER (differing > 0) AS revised,
       max(revision)::DOUBLE AS largest_revision
FROM compared
GROUP BY ALL
