-- Who holds each minute after the busiest client's reload.
-- uses: reloaded_minute_fact
SELECT market, channel, event_minute, client_id, hit_id, asset_id, detection_seconds, average_audience,
       client_id IN (FROM busiest_client) AS reloaded
FROM reloaded_minute_fact
