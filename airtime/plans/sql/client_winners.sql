-- Each client's best row per market, channel and minute, boundary rows included.
-- uses: stage_minutes
SELECT * FROM stage_minutes
QUALIFY 1 = row_number() OVER (
    PARTITION BY client_id, lower(rtrim(market, ' ')), lower(rtrim(channel, ' ')), event_minute
    ORDER BY detection_seconds DESC, local_stop = event_minute, client_id, hit_id, asset_id,
             average_audience, channel, country, discipline, event, event_date, is_live, is_prime,
             local_start, local_stop, market, medal_ceremony, region, share, source_start,
             source_stop, sport, tv_rating, utc_start, utc_stop)
