-- The detections, however the hits are cut into batches.
-- uses: enrich_detections
SELECT * FROM enrich_detections
