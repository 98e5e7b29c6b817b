-- Each client's claimed minutes by the client that holds them in the minute fact.
-- uses: stage_minutes, build_minute_fact
WITH claims AS (
    SELECT client_id, lower(rtrim(market, ' ')) AS market, lower(rtrim(channel, ' ')) AS channel,
           event_minute, max(detection_seconds) AS seconds
    FROM stage_minutes WHERE local_stop <> event_minute
    GROUP BY 1, 2, 3, 4
)
SELECT c.client_id, f.client_id AS winner_client_id, count(*) AS minutes, sum(seconds)::BIGINT AS claimed_seconds
FROM claims c
LEFT JOIN build_minute_fact f
    ON f.event_minute = c.event_minute
   AND lower(rtrim(f.market, ' ')) IS NOT DISTINCT FROM c.market
   AND lower(rtrim(f.channel, ' ')) IS NOT DISTINCT FROM c.channel
GROUP BY ALL
