-- The minute fact with its names folded.
-- uses: build_minute_fact
SELECT * EXCLUDE (region, market, channel, sport, discipline, event),
       lower(rtrim(COLUMNS('^(region|market|channel|sport|discipline|event)$'), ' '))
FROM build_minute_fact
