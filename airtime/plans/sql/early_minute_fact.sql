-- The minute fact of the hits that were recorded before the last load.
WITH hits AS (SELECT * FROM hits WHERE recorded_utc IS NULL OR recorded_utc < '2024-03-07')
SELECT * FROM ({{build_minute_fact}})
