-- Runs of consecutive aired minutes without an audience.
-- uses: folded_fact
WITH numbered AS (
    SELECT *, count(average_audience) OVER (PARTITION BY market, channel) > 0 AS channel_ever_rated,
           event_minute - to_minutes(row_number() OVER (
               PARTITION BY market, channel, average_audience IS NULL ORDER BY event_minute)) AS run
    FROM folded_fact WHERE market IS NOT NULL AND channel IS NOT NULL
)
SELECT market, channel, min(event_minute) AS first_minute, max(event_minute) AS last_minute,
       count(*) AS minutes, count(DISTINCT client_id) AS clients, channel_ever_rated
FROM numbered WHERE average_audience IS NULL
GROUP BY market, channel, run, channel_ever_rated
