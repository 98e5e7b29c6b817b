-- Steps from one aired minute to the next, by market and the two sports.
-- uses: folded_fact
WITH steps AS (
    SELECT market, a.sport AS from_sport, b.sport AS to_sport, a.average_audience AS earlier,
           b.average_audience AS later, a.average_audience >= 0 AND b.average_audience >= 0 AS rated
    FROM folded_fact a JOIN folded_fact b USING (market, channel)
    WHERE b.event_minute = a.event_minute + INTERVAL 1 MINUTE AND a.sport IS NOT NULL AND b.sport IS NOT NULL
)
SELECT market, from_sport, to_sport, count(*) AS steps,
       count(*) / sum(count(*)) OVER (PARTITION BY market, from_sport) AS probability,
       count(*) FILTER (rated) AS rated_steps,
       sum(later) FILTER (rated) / nullif(sum(earlier) FILTER (rated), 0) AS retention
FROM steps
GROUP BY market, from_sport, to_sport
