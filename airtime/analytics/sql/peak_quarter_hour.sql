-- The fifteen consecutive rated minutes with the largest audience per channel and day.
-- uses: folded_fact
WITH members AS (
    SELECT *, event_minute - to_minutes(unnest(range(15))) AS start_minute
    FROM folded_fact WHERE market IS NOT NULL AND channel IS NOT NULL AND average_audience IS NOT NULL
)
SELECT market, channel, start_minute::DATE AS day, start_minute, sum(average_audience) / 15 AS audience_avg,
       count(*) FILTER (is_live = 'LIVE') AS live_minutes
FROM members
GROUP BY market, channel, start_minute
HAVING count(*) = 15
QUALIFY 1 = row_number() OVER (
    PARTITION BY market, channel, start_minute::DATE ORDER BY sum(average_audience) DESC, start_minute)
