-- Each client's rows and viewer hours after the early load, and after the busiest client's reload.
-- uses: reloaded_minute_fact, load_assets, enrich_detections
WITH early_detections AS (
    WITH hits AS (SELECT * FROM hits WHERE recorded_utc IS NULL OR recorded_utc < '2024-03-07')
    SELECT * FROM ({{enrich_detections}})
), early_reports AS (
    WITH build_minute_fact AS (FROM early_minute_fact) SELECT * FROM ({{build_reports}})
), later_reports AS (
    WITH build_minute_fact AS (FROM reloaded_minute_fact) SELECT * FROM ({{build_reports}})
), owners AS (
    SELECT *, phase = 'reloaded' AND client_id IN (FROM busiest_client) AS is_later
    FROM (SELECT DISTINCT unnest(['early', 'reloaded']) AS phase, client_id FROM hit_params WHERE client_id IS NOT NULL)
), detected AS (
    FROM (SELECT *, false AS is_later FROM early_detections UNION ALL SELECT *, true FROM enrich_detections)
    JOIN owners USING (client_id, is_later)
), credited AS (
    SELECT *, 'early' AS phase FROM early_minute_fact UNION ALL SELECT *, 'reloaded' FROM reloaded_minute_fact
), hours AS (
    SELECT phase, client_id,
           (sum(viewer_hours) FILTER (report_level = 0))::DECIMAL(28, 2) AS channel_viewer_hours,
           (sum(viewer_hours) FILTER (report_level = 1))::DECIMAL(28, 2) AS sport_viewer_hours,
           (sum(viewer_hours) FILTER (report_level = 2))::DECIMAL(28, 2) AS discipline_viewer_hours,
           (sum(viewer_hours) FILTER (report_level = 3))::DECIMAL(28, 2) AS event_viewer_hours
    FROM (SELECT *, false AS is_later FROM early_reports UNION ALL SELECT *, true FROM later_reports)
    JOIN owners USING (client_id, is_later)
    WHERE lower(rtrim(COLUMNS('^(is_prime|is_live|medal_ceremony)$'), ' ')) = 'all'
    GROUP BY ALL
), counted AS (
    SELECT phase, client_id, 'asset' AS kind FROM load_assets JOIN owners USING (client_id)
    UNION ALL SELECT phase, client_id, 'unaired' FROM load_assets JOIN owners USING (client_id)
              ANTI JOIN detected USING (phase, asset_id)
    UNION ALL SELECT phase, client_id, 'detection' FROM detected
    UNION ALL SELECT phase, client_id, 'uncredited' FROM detected ANTI JOIN credited USING (phase, client_id, hit_id)
    UNION ALL SELECT phase, client_id, 'minute' FROM credited
)
SELECT phase, client_id, count(*) FILTER (kind = 'asset') AS assets,
       count(*) FILTER (kind = 'unaired') AS unaired_assets,
       count(*) FILTER (kind = 'detection') AS detections,
       count(*) FILTER (kind = 'uncredited') AS uncredited_detections,
       count(*) FILTER (kind = 'minute') AS minutes,
       channel_viewer_hours, sport_viewer_hours, discipline_viewer_hours, event_viewer_hours
FROM owners LEFT JOIN counted USING (phase, client_id) LEFT JOIN hours USING (phase, client_id)
GROUP BY ALL
