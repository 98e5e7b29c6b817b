-- The audience and rating points of the minutes credited to each hit.
-- uses: enrich_detections, build_minute_fact
SELECT client_id, hit_id, count(detection_seconds) AS minutes_won,
       coalesce(sum(detection_seconds), 0)::BIGINT AS seconds_won,
       sum(average_audience * detection_seconds)
           / sum(detection_seconds) FILTER (average_audience IS NOT NULL) AS audience_avg,
       max(average_audience) AS audience_max, sum(tv_rating * detection_seconds) / 60 AS rating_points
FROM (SELECT DISTINCT client_id, hit_id FROM enrich_detections)
LEFT JOIN (SELECT * FROM build_minute_fact WHERE detection_seconds > 0) USING (client_id, hit_id)
GROUP BY ALL
