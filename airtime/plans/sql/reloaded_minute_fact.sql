-- The busiest client's minutes from all hits against the others' stored minutes from early hits.
-- uses: early_minute_fact, busiest_client, client_winners
SELECT * FROM (
    SELECT * FROM early_minute_fact ANTI JOIN busiest_client USING (client_id)
    UNION ALL
    SELECT * FROM client_winners SEMI JOIN busiest_client USING (client_id))
QUALIFY local_stop <> event_minute AND 1 = row_number() OVER (
    PARTITION BY lower(rtrim(market, ' ')), lower(rtrim(channel, ' ')), event_minute
    ORDER BY detection_seconds DESC, local_stop = event_minute, client_id)
