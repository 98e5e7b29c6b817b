-- The greatest non-negative audience per folded territory, channel and exact minute.
SELECT lower(rtrim(territory, ' ')) AS territory, lower(rtrim(channel, ' ')) AS channel, event_minute,
       max(average_audience) AS audience
FROM audience_minutes
WHERE territory IS NOT NULL AND channel IS NOT NULL AND average_audience >= 0
  AND event_minute = date_trunc('minute', event_minute)
GROUP BY 1, 2, 3
