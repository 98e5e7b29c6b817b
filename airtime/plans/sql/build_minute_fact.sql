-- One winner per market, channel and minute, unless it stops as the minute begins.
-- uses: client_winners
SELECT * FROM client_winners
QUALIFY local_stop <> event_minute AND 1 = row_number() OVER (
    PARTITION BY lower(rtrim(market, ' ')), lower(rtrim(channel, ' ')), event_minute
    ORDER BY detection_seconds DESC, local_stop = event_minute, client_id)
