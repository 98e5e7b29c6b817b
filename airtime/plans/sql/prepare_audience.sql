-- Delivered lines as typed audience rows, or with the reason for rejecting them.
-- uses: read_rating_text
WITH judged AS (
    SELECT *,
           try_cast(regexp_extract(date_text, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS day,
           try_cast(regexp_extract(time_text, '^ *(([01]\d|2[0-3]):[0-5]\d) *$', 1) || ':00' AS TIME) AS clock,
           [try_cast(regexp_extract(replace(text, ',', ''), '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 4))
            FOR text IN [audience_text, rating_text, share_text]] AS numbers,
           CASE WHEN bad_line IS NOT NULL THEN 'malformed'
                WHEN coalesce(trim(territory, ' '), '') = '' OR coalesce(trim(channel, ' '), '') = '' THEN 'no_name'
                WHEN day IS NULL OR year(day) < 1 THEN 'bad_date'
                WHEN clock IS NULL THEN 'bad_time' END AS reject_reason
    FROM read_rating_text
)
SELECT file_path, line_no, reject_reason, territory, channel, day + clock AS event_minute,
       numbers[1] AS average_audience, numbers[2] AS tv_rating, numbers[3] AS share, day AS event_date
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT file_path, line_no, reject_reason FROM judged WHERE reject_reason IS NOT NULL
