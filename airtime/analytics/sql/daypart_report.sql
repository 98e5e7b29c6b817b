-- Airtime and audience by the part of the day in which each minute lies.
-- uses: folded_fact
SELECT client_id, market, channel,
       CASE WHEN hour(event_minute) < 6 THEN 'night' WHEN hour(event_minute) < 12 THEN 'morning'
            WHEN hour(event_minute) < 17 THEN 'afternoon' WHEN hour(event_minute) < 19 THEN 'early evening'
            WHEN hour(event_minute) < 23 THEN 'prime' ELSE 'late' END AS daypart,
       count(*) AS aired_minutes, count(*) FILTER (is_prime = 'Prime') AS flagged_prime,
       avg(average_audience) AS audience_avg, sum(average_audience) / 60 AS viewer_hours
FROM folded_fact
GROUP BY ALL
