-- Hours and audience weighted by true seconds.
-- uses: minute_fact_exact
SELECT client_id, lower(rtrim(market, ' ')) AS market, lower(rtrim(channel, ' ')) AS channel,
       lower(rtrim(sport, ' ')) AS sport, count(*) / 60 AS counted_hours, sum(aired_seconds) / 3600 AS aired_hours,
       coalesce(sum(aired_seconds) FILTER (average_audience IS NOT NULL), 0) / 3600 AS rated_hours,
       sum(average_audience::DECIMAL(28, 4) * aired_seconds) / 3600 AS viewer_hours,
       sum(average_audience::DECIMAL(28, 4) * aired_seconds)
           / sum(aired_seconds) FILTER (average_audience IS NOT NULL) AS audience_avg,
       sum(share::DECIMAL(28, 4) * aired_seconds) / sum(aired_seconds) FILTER (share IS NOT NULL) AS share_avg
FROM minute_fact_exact
GROUP BY 1, 2, 3, 4
