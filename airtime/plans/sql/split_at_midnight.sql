-- The two halves of each detection that stops on the next local day.
-- uses: enrich_detections
WITH crossing AS (SELECT * FROM enrich_detections WHERE local_stop::DATE - local_start::DATE = 1)
SELECT *, local_start AS segment_start, local_start::DATE + TIME '23:59:59' AS segment_stop FROM crossing
UNION ALL
SELECT *, local_stop::DATE::TIMESTAMP, local_stop FROM crossing
