-- The channel report over the final holders of the minutes.
-- uses: standalone_winners
WITH build_minute_fact AS (SELECT * FROM standalone_winners)
SELECT * FROM ({{report_channel}})
