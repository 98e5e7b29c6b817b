-- Minutes and viewer hours when clients share each minute in proportion to their seconds.
-- uses: exact_candidates
WITH named AS (
    SELECT * REPLACE (lower(rtrim(market, ' ')) AS market, lower(rtrim(channel, ' ')) AS channel)
    FROM exact_candidates
), claims AS (
    SELECT client_id, market, channel, min(average_audience) AS audience, count(*) OVER slot AS rivals,
           max(aired_seconds) / sum(max(aired_seconds)) OVER slot AS part
    FROM named
    GROUP BY client_id, market, channel, event_minute
    WINDOW slot AS (PARTITION BY market, channel, event_minute)
)
SELECT client_id, market, channel, count(*) AS claimed_minutes, count(*) FILTER (rivals > 1) AS contested_minutes,
       sum(part) AS credited_minutes, sum(audience * part) / 60 AS viewer_hours
FROM claims
GROUP BY ALL
