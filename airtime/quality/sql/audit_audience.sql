-- Rows, distinct minutes and faults of the ratings per territory, channel and day.
SELECT lower(rtrim(territory, ' ')) AS territory, lower(rtrim(channel, ' ')) AS channel,
       event_minute::DATE AS day, count(*) AS row_count, count(DISTINCT event_minute) AS minutes,
       count(*) FILTER (event_minute <> date_trunc('minute', event_minute)) AS off_minute,
       count(*) FILTER (average_audience IS NULL OR tv_rating IS NULL OR share IS NULL) AS missing_measure,
       count(*) FILTER (average_audience < 0 OR tv_rating NOT BETWEEN 0 AND 100
                        OR share NOT BETWEEN 0 AND 100) AS out_of_range,
       count(*) FILTER (tv_rating > share) AS rating_above_share,
       count(*) FILTER (event_date <> event_minute::DATE) AS other_date
FROM audience_minutes
GROUP BY 1, 2, 3
