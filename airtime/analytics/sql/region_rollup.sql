-- Totals per client worldwide and per region, market and channel.
-- uses: folded_fact
WITH totals AS (
    SELECT client_id, (3 - bit_count(grouping(region, market, channel)))::INT AS depth, region, market, channel,
           count(*) AS aired_minutes, count(*) FILTER (is_live = 'LIVE') AS live_minutes,
           count(*) FILTER (is_prime = 'Prime') AS prime_minutes, count(DISTINCT asset_id) AS assets,
           sum(average_audience) / 60 AS viewer_hours
    FROM folded_fact
    GROUP BY client_id, ROLLUP (region, market, channel)
)
SELECT *, if(depth = 0, NULL, aired_minutes / sum(aired_minutes) OVER (
           PARTITION BY client_id, depth, if(depth > 1, region, NULL), if(depth > 2, market, NULL))) AS share_of_parent
FROM totals
