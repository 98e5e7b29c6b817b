-- One detection per country, channel and rated minute; unrated detections all stay.
-- uses: audience_interval_join
SELECT * FROM audience_interval_join
QUALIFY event_minute IS NULL OR local_stop <> event_minute AND 1 = row_number() OVER (
    PARTITION BY lower(rtrim(country, ' ')), lower(rtrim(channel, ' ')), event_minute
    ORDER BY viewer_seconds DESC, local_stop = event_minute, client_id, hit_id, asset_id,
             average_audience, channel, country, event_date, local_start, local_stop, share, tv_rating)
