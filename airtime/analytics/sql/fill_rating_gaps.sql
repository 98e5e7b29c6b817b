-- Interpolated audiences for gaps of one to ten minutes.
-- uses: audience_series
WITH gaps AS (
    SELECT territory, channel, event_minute AS previous_minute, audience,
           lead(event_minute) OVER series AS next_minute, lead(audience) OVER series AS next_audience,
           date_diff('minute', event_minute, lead(event_minute) OVER series) AS length
    FROM audience_series
    WINDOW series AS (PARTITION BY territory, channel ORDER BY event_minute)
)
SELECT territory, channel, previous_minute + to_minutes(step) AS event_minute, previous_minute, next_minute,
       audience + (next_audience - audience) * (step / length) AS filled_audience
FROM (SELECT *, unnest(range(1, length)) AS step FROM gaps WHERE length <= 11)
