-- Audience per client and UTC minute, with each day's peak.
-- uses: minute_fact_exact
WITH curve AS (
    SELECT client_id, date_trunc('minute', event_minute - (local_start - utc_start)) AS utc_minute,
           count(*) AS channel_minutes, count(average_audience) AS rated_minutes,
           count(DISTINCT lower(rtrim(market, ' '))) AS markets, sum(average_audience) AS total
    FROM minute_fact_exact WHERE utc_start IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (total), total::DOUBLE AS total_audience,
       total IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY client_id, utc_minute::DATE ORDER BY total DESC NULLS LAST, utc_minute) AS is_daily_peak
FROM curve
