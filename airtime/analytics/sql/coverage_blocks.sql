-- Blocks of airings that lie less than 120 seconds apart on one feed.
-- uses: distinct_airings
WITH reached AS (
    SELECT *, max(utc_stop) OVER (PARTITION BY media_id ORDER BY utc_start, utc_stop, asset_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM distinct_airings
), numbered AS (
    SELECT *, count(*) FILTER (utc_start >= reach + INTERVAL 120 SECOND)
                  OVER (PARTITION BY media_id ORDER BY utc_start) AS block
    FROM reached
)
SELECT media_id, min(utc_start) AS block_start, max(utc_stop) AS block_stop, count(*) AS airings,
       count(DISTINCT asset_id) AS assets,
       sum(greatest(0, epoch_us(utc_stop) - epoch_us(greatest(utc_start, reach)))) / 1e6 AS covered_seconds
FROM numbered
GROUP BY media_id, block
