"""Overview query across all seven published tables, which must be registered in the session."""

from __future__ import annotations

# Totals for each client in ``{hit_params}``, including unaired assets and uncredited detections.
# Viewer hours come from rows where is_prime, is_live and medal_ceremony are all labelled "All".
CLIENT_OVERVIEW_SQL = """
WITH asset_counts AS (
    SELECT client_id, count(*) AS assets, count_if(aired.asset_id IS NULL) AS unaired_assets
    FROM assets LEFT JOIN (SELECT DISTINCT asset_id FROM detections) aired USING (asset_id)
    GROUP BY client_id
), hit_counts AS (
    SELECT client_id, sum(detections) AS detections, sum(minutes) AS minutes,
           sum(if(minutes = 0, detections, 0)) AS uncredited_detections
    FROM (
        SELECT client_id, count_if(NOT is_minute) AS detections, count_if(is_minute) AS minutes
        FROM (SELECT client_id, hit_id, false AS is_minute FROM detections
              UNION ALL SELECT client_id, hit_id, true FROM minute_fact)
        GROUP BY client_id, hit_id)
    GROUP BY client_id
), hours AS (
    SELECT client_id,
           CAST(sum(viewer_hours) FILTER (WHERE level = 0) AS DECIMAL(28, 2)) AS channel,
           CAST(sum(viewer_hours) FILTER (WHERE level = 1) AS DECIMAL(28, 2)) AS sport,
           CAST(sum(viewer_hours) FILTER (WHERE level = 2) AS DECIMAL(28, 2)) AS discipline,
           CAST(sum(viewer_hours) FILTER (WHERE level = 3) AS DECIMAL(28, 2)) AS event
    FROM (
        SELECT 0 AS level, client_id, is_prime, is_live, medal_ceremony, viewer_hours
        FROM report_channel
        UNION ALL
        SELECT 1, client_id, is_prime, is_live, medal_ceremony, viewer_hours FROM report_sport
        UNION ALL
        SELECT 2, client_id, is_prime, is_live, medal_ceremony, viewer_hours FROM report_discipline
        UNION ALL
        SELECT 3, client_id, is_prime, is_live, medal_ceremony, viewer_hours FROM report_event)
    WHERE lower(rtrim(is_prime)) = 'all' AND lower(rtrim(is_live)) = 'all'
      AND lower(rtrim(medal_ceremony)) = 'all'
    GROUP BY client_id
)
SELECT client_id,
       zeroifnull(assets) AS assets,
       zeroifnull(unaired_assets) AS unaired_assets,
       zeroifnull(detections) AS detections,
       zeroifnull(uncredited_detections) AS uncredited_detections,
       zeroifnull(minutes) AS minutes,
       channel AS channel_viewer_hours,
       sport AS sport_viewer_hours,
       discipline AS discipline_viewer_hours,
       event AS event_viewer_hours
FROM (SELECT DISTINCT client_id FROM {hit_params} WHERE client_id IS NOT NULL)
LEFT JOIN asset_counts USING (client_id)
LEFT JOIN hit_counts USING (client_id)
LEFT JOIN hours USING (client_id)
"""
