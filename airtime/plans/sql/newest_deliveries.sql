-- The delivered line that counts for each territory, channel and minute.
-- uses: prepare_audience
SELECT territory, channel, event_minute, average_audience, tv_rating, share, event_date, file_path, line_no
FROM prepare_audience JOIN rating_files USING (file_path)
WHERE reject_reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY lower(rtrim(territory, ' ')), lower(rtrim(channel, ' ')), event_minute
    ORDER BY modified_utc DESC, file_path DESC, line_no DESC)
