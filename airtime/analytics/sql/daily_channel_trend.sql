-- Airtime per client, channel and day, with running and seven-day viewer hours.
-- uses: folded_fact
WITH daily AS (
    SELECT client_id, market, channel, event_minute::DATE AS day, count(*) AS aired_minutes,
           count(average_audience) AS rated_minutes, coalesce(sum(average_audience), 0) AS audience
    FROM folded_fact GROUP BY ALL
)
SELECT d.client_id, d.market, d.channel, d.day, d.aired_minutes, d.rated_minutes,
       d.audience / 60 AS viewer_hours, sum(e.audience) / 60 AS viewer_hours_to_date,
       sum(e.audience) FILTER (d.day - e.day < 7) / 60 AS viewer_hours_7d,
       max(d.aired_minutes) - coalesce(max(e.aired_minutes) FILTER (d.day - e.day = 1), 0) AS minutes_change
FROM daily d
JOIN daily e ON e.client_id = d.client_id AND e.market IS NOT DISTINCT FROM d.market
            AND e.channel IS NOT DISTINCT FROM d.channel AND e.day <= d.day
GROUP BY ALL
