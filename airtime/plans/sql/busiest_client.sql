-- The client with most extracted hits.
-- uses: extract_detections
SELECT client_id FROM extract_detections GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
