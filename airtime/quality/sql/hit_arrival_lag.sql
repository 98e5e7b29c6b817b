-- Seconds from the end of an airing until it was recorded, per market and UTC day.
SELECT market_id, utc_stop::DATE AS utc_day, count(*) AS hits,
       count(*) FILTER (late > 3600) AS over_an_hour, count(*) FILTER (late > 86400) AS over_a_day,
       max(recorded_utc) AS last_recorded_utc,
       quantile_cont(late, 0.5) AS median_lag, quantile_cont(late, 0.99) AS p99_lag
FROM (SELECT *, (epoch_us(recorded_utc) - epoch_us(utc_stop)) // 1000000 AS late FROM hits)
LEFT JOIN media_sources USING (media_id)
WHERE late IS NOT NULL
GROUP BY ALL
