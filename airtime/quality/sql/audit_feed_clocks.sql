-- Each feed's most frequent clock offset per UTC day, and the hits that stray from it.
WITH offsets AS (
    SELECT media_id, utc_start::DATE AS utc_day, (epoch_us(local_start) - epoch_us(utc_start)) // 1000000 AS gap
    FROM hits
    WHERE media_id IS NOT NULL AND local_start IS NOT NULL AND utc_start IS NOT NULL
), usual AS (
    SELECT media_id, utc_day, gap AS usual_offset
    FROM offsets
    GROUP BY media_id, utc_day, gap
    QUALIFY 1 = row_number() OVER (PARTITION BY media_id, utc_day ORDER BY count(*) DESC, gap)
)
SELECT media_id, utc_day, count(*) AS hits, usual_offset,
       count(*) FILTER (gap <> usual_offset) AS stray_hits, max(abs(gap - usual_offset)) AS max_deviation,
       usual_offset <> lag(usual_offset, 1, usual_offset)
           OVER (PARTITION BY media_id ORDER BY utc_day) AS offset_changed
FROM offsets JOIN usual USING (media_id, utc_day)
GROUP BY media_id, utc_day, usual_offset
