-- Each visible airing of positive length, once.
SELECT DISTINCT media_id, asset_id, utc_start, utc_stop
FROM hits
WHERE visible AND media_id IS NOT NULL AND asset_id IS NOT NULL AND utc_start < utc_stop
