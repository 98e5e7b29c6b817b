-- Rows, seconds and viewer hours per published table and client.
-- uses: load_assets, enrich_detections, build_minute_fact, build_reports
WITH stored AS (
    SELECT 1 AS table_no, client_id, NULL::BIGINT AS seconds, NULL::DECIMAL(28, 2) AS hours FROM load_assets
    UNION ALL SELECT 2, client_id, NULL, NULL FROM enrich_detections
    UNION ALL SELECT 3, client_id, detection_seconds, NULL FROM build_minute_fact
    UNION ALL SELECT 4 + report_level, client_id, NULL, viewer_hours FROM build_reports
), expected AS (
    SELECT DISTINCT unnest(range(1, 8)) AS table_no, client_id FROM hit_params WHERE client_id IS NOT NULL
)
SELECT ['assets', 'detections', 'minute_fact', 'report_channel', 'report_sport',
        'report_discipline', 'report_event'][table_no] AS table_name,
       client_id, count(stored.client_id) AS row_count, sum(seconds)::BIGINT AS seconds_total,
       sum(hours)::DECIMAL(28, 2) AS viewer_hours_total
FROM expected LEFT JOIN stored USING (table_no, client_id)
GROUP BY ALL
