-- The minute fact with clients isolated.
-- uses: client_winners
SELECT market, channel, event_minute, client_id, hit_id, asset_id, detection_seconds, average_audience
FROM client_winners
WHERE local_stop <> event_minute
