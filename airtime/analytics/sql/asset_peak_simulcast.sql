-- The most feeds that show each asset at one instant, and the time it is on two or more.
-- uses: distinct_airings
WITH edges AS (
    SELECT asset_id, media_id, unnest([utc_start, utc_stop]) AS moment, unnest([1, -1]) AS step
    FROM distinct_airings
), per_feed AS (
    SELECT asset_id, moment, sum(step) AS change,
           sum(sum(step)) OVER (PARTITION BY asset_id, media_id ORDER BY moment) AS running
    FROM edges GROUP BY asset_id, media_id, moment
), levels AS (
    SELECT asset_id, moment, (sum(sum(sign(running) - sign(running - change))) OVER timeline)::BIGINT AS feeds,
           epoch_us(lead(moment) OVER timeline) - epoch_us(moment) AS lasting
    FROM per_feed GROUP BY asset_id, moment
    WINDOW timeline AS (PARTITION BY asset_id ORDER BY moment)
)
SELECT asset_id, max(feeds) AS peak_feeds, first(moment ORDER BY feeds DESC, moment) AS peak_utc,
       coalesce(sum(lasting) FILTER (feeds > 1), 0) / 1e6 AS simulcast_seconds
FROM levels
GROUP BY asset_id
