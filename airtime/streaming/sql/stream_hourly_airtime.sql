-- Distinct airings and their seconds per client, feed and UTC hour.
-- uses: distinct_airings
SELECT client_id, media_id, hour_utc, count(*) AS airings,
       sum(epoch_us(least(utc_stop, hour_utc + INTERVAL 1 HOUR)) - epoch_us(greatest(utc_start, hour_utc)))
           / 1e6 AS aired_seconds
FROM (SELECT *, unnest(range(date_trunc('hour', utc_start), utc_stop, INTERVAL 1 HOUR)) AS hour_utc
      FROM distinct_airings)
JOIN source_assets USING (asset_id)
JOIN hit_params USING (params_id)
WHERE client_id IS NOT NULL
GROUP BY ALL
