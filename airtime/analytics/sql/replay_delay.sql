-- Quantiles of the seconds from a session's start to its first showing in a market.
-- uses: enrich_detections
WITH delays AS (
    SELECT client_id, lower(rtrim(market, ' ')) AS market, lower(rtrim(sport, ' ')) AS sport, asset_id,
           min(epoch_us(utc_start) - epoch_us(source_start)) / 1e6 AS delay, bool_or(is_live = 'LIVE') AS live
    FROM enrich_detections WHERE utc_start >= source_start
    GROUP BY 1, 2, 3, 4
)
SELECT client_id, market, sport, count(*) AS assets, count(*) FILTER (live) AS shown_live,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.9) AS p90_delay
FROM delays
GROUP BY ALL
