-- One winner per market, channel and minute by true overlap seconds.
-- uses: exact_candidates
SELECT * FROM exact_candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY lower(rtrim(market, ' ')), lower(rtrim(channel, ' ')), event_minute
    ORDER BY aired_seconds DESC, client_id, hit_id, asset_id, average_audience, channel, local_start,
             market, share, sport, utc_start)
