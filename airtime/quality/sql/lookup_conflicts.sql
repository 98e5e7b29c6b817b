-- Keys that several rows of a map, the bridges or the ratings share.
WITH maps AS (
    SELECT 'country_map' AS table_name, lower(rtrim(COLUMNS(*), ' ')) FROM country_map
    UNION ALL
    SELECT 'channel_map', lower(rtrim(COLUMNS(*), ' ')) FROM channel_map
), keys AS (
    SELECT table_name, detection_name AS key1, NULL::VARCHAR AS key2, NULL::VARCHAR AS key3,
           NULL::TIMESTAMP AS event_minute, count(*) AS row_count,
           count(DISTINCT [audience_name, display_name]) AS variants
    FROM maps WHERE detection_name IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT 'label_bridges', lower(rtrim(bridge, ' ')), lower(rtrim(flag_link, ' ')),
           lower(rtrim(report_label, ' ')), NULL, count(*), 1
    FROM label_bridges WHERE COLUMNS(*) IS NOT NULL GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'audience_minutes', lower(rtrim(territory, ' ')), lower(rtrim(channel, ' ')), NULL, event_minute,
           count(*), count(DISTINCT [average_audience, tv_rating, share, epoch(event_date)::BIGINT])
    FROM audience_minutes
    WHERE territory IS NOT NULL AND channel IS NOT NULL AND event_minute IS NOT NULL
    GROUP BY 2, 3, 5
)
SELECT * FROM keys WHERE row_count > 1
