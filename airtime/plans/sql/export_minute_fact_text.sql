-- The minute fact as it reads back from text: empty text has become null.
-- uses: build_minute_fact
SELECT * REPLACE (nullif(country, '') AS country, nullif(market, '') AS market,
                  nullif(region, '') AS region, nullif(channel, '') AS channel,
                  nullif(sport, '') AS sport, nullif(discipline, '') AS discipline,
                  nullif(event, '') AS event, nullif(medal_ceremony, '') AS medal_ceremony)
FROM build_minute_fact
