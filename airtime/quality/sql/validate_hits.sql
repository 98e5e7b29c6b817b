-- Rows per hit id and broken rule.
WITH counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY hit_id) AS same_id,
           count(*) OVER (PARTITION BY hit_id, asset_id, media_id, visible, local_start, local_stop,
                                       utc_start, utc_stop, recorded_utc) AS same_row
    FROM hits
), tested AS (
    SELECT hit_id,
           visible IS NULL AS null_visible,
           a.asset_id IS NULL AS unknown_asset,
           m.media_id IS NULL AS unknown_feed,
           local_start IS NULL OR local_stop IS NULL OR utc_start IS NULL OR utc_stop IS NULL AS null_time,
           local_stop < local_start AS reversed,
           local_stop = local_start AS empty,
           local_stop::DATE - local_start::DATE >= 2 AS multi_day,
           epoch_us(local_stop) - epoch_us(local_start) <> epoch_us(utc_stop) - epoch_us(utc_start) AS clocks_disagree,
           same_row > 1 AS repeated_row,
           same_id > same_row AS conflicting_id
    FROM counted h
    LEFT JOIN source_assets a ON a.asset_id = h.asset_id
    LEFT JOIN media_sources m ON m.media_id = h.media_id
)
SELECT hit_id, rule, count(*) AS row_count
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (hit_id)) INTO NAME rule VALUE broken)
WHERE broken
GROUP BY ALL
