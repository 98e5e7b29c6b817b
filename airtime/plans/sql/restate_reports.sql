-- Channel report groups whose hours change once the deliveries are merged.
-- uses: report_channel, merge_audience
WITH restated AS (
    WITH audience_minutes AS (SELECT * FROM merge_audience)
    SELECT * FROM ({{report_channel}})
), sides AS (
    SELECT client_id, lower(rtrim(COLUMNS('^(market|channel|is_prime|is_live|medal_ceremony)$'), ' ')),
           broadcast_hours, viewer_hours, hours_with_audience, is_new
    FROM (SELECT *, false AS is_new FROM report_channel UNION ALL SELECT *, true FROM restated)
), paired AS (
    SELECT client_id, market, channel, is_prime, is_live, medal_ceremony,
           CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END AS change_type,
           max(broadcast_hours) FILTER (NOT is_new) AS old_broadcast_hours,
           max(broadcast_hours) FILTER (is_new) AS new_broadcast_hours,
           max(viewer_hours) FILTER (NOT is_new) AS old_viewer_hours,
           max(viewer_hours) FILTER (is_new) AS new_viewer_hours,
           max(hours_with_audience) FILTER (NOT is_new) AS old_hours_with_audience,
           max(hours_with_audience) FILTER (is_new) AS new_hours_with_audience
    FROM sides
    GROUP BY ALL
)
SELECT * FROM paired
WHERE old_broadcast_hours IS DISTINCT FROM new_broadcast_hours
   OR old_viewer_hours IS DISTINCT FROM new_viewer_hours
   OR old_hours_with_audience IS DISTINCT FROM new_hours_with_audience
