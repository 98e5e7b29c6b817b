-- The ten events with most viewer hours per client and market.
-- uses: folded_fact
SELECT client_id, market,
       (row_number() OVER (PARTITION BY client_id, market
                           ORDER BY sum(average_audience) DESC, sport, discipline, event))::INT AS rank_no,
       sport, discipline, event, count(*) AS rated_minutes, sum(average_audience) / 60 AS viewer_hours,
       max(average_audience) AS peak_audience,
       first(event_minute ORDER BY average_audience DESC, event_minute) AS peak_minute
FROM folded_fact
WHERE market IS NOT NULL AND event IS NOT NULL AND average_audience IS NOT NULL
GROUP BY client_id, market, sport, discipline, event
QUALIFY rank_no <= 10
