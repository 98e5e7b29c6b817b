-- The minute rows that the busiest client's reload would add and remove, per client and day.
-- uses: reloaded_minute_fact
SELECT client_id, event_minute::DATE AS air_date,
       count(*) FILTER (sign > 0) AS rows_added, count(*) FILTER (sign < 0) AS rows_removed,
       sum(sign * detection_seconds)::BIGINT AS seconds_change,
       coalesce(sum(if(sign > 0, average_audience, -average_audience)), 0)::DECIMAL(28, 4) AS audience_change
FROM (SELECT *, 1 AS sign FROM (FROM reloaded_minute_fact EXCEPT ALL FROM early_minute_fact)
      UNION ALL SELECT *, -1 FROM (FROM early_minute_fact EXCEPT ALL FROM reloaded_minute_fact))
GROUP BY ALL
