-- Each client's minutes per day in the early fact, and once three days are taken from all hits.
-- uses: early_minute_fact, build_minute_fact
WITH backfilled AS (
    FROM early_minute_fact WHERE event_minute::DATE NOT BETWEEN '2024-03-06' AND '2024-03-08'
    UNION ALL
    FROM build_minute_fact WHERE event_minute::DATE BETWEEN '2024-03-06' AND '2024-03-08'
), states AS (
    SELECT 'before' AS state, * FROM early_minute_fact
    UNION ALL SELECT 'after', * FROM backfilled
    UNION ALL SELECT 'added', * FROM (FROM backfilled EXCEPT ALL FROM early_minute_fact)
    UNION ALL SELECT 'removed', * FROM (FROM early_minute_fact EXCEPT ALL FROM backfilled)
)
SELECT client_id, event_minute::DATE AS air_date,
       count(*) FILTER (state = 'before') AS rows_before,
       count(*) FILTER (state = 'after') AS rows_after,
       count(*) FILTER (state = 'added') AS rows_added,
       count(*) FILTER (state = 'removed') AS rows_removed,
       (sum(detection_seconds) FILTER (state = 'after'))::BIGINT AS seconds_total,
       (sum(average_audience) FILTER (state = 'after'))::DECIMAL(28, 4) AS audience_total
FROM states GROUP BY ALL
