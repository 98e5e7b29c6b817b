-- The last recorded version of each hit, if it is visible.
SELECT * EXCLUDE (visible) FROM hits
QUALIFY visible AND 1 = row_number() OVER (
    PARTITION BY hit_id
    ORDER BY recorded_utc DESC NULLS LAST, visible IS TRUE, utc_stop DESC NULLS LAST, utc_start DESC NULLS LAST,
             local_stop DESC NULLS LAST, local_start DESC NULLS LAST, asset_id DESC NULLS LAST,
             media_id DESC NULLS LAST)
