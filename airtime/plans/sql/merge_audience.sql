-- The audience table after upserting the newest deliveries.
-- uses: newest_deliveries
SELECT territory, channel, event_minute, average_audience, tv_rating, share, event_date,
       CASE WHEN file_path IS NULL THEN 'kept'
            WHEN count(*) OVER same_key > 1 THEN 'updated' ELSE 'inserted' END AS action
FROM (SELECT * FROM audience_minutes UNION ALL BY NAME SELECT * FROM newest_deliveries)
WINDOW same_key AS (PARTITION BY lower(rtrim(territory, ' ')), lower(rtrim(channel, ' ')), event_minute)
QUALIFY file_path IS NOT NULL OR count(file_path) OVER same_key = 0
