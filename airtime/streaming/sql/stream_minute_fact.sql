-- The final holder of each minute.
-- uses: standalone_winners
SELECT market, channel, event_minute, client_id, hit_id, asset_id, detection_seconds, average_audience
FROM standalone_winners
