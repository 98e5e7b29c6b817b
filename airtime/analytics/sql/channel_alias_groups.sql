-- Groups of mapped channel names connected through shared audience names, with their hits.
WITH RECURSIVE entries AS (
    SELECT DISTINCT lower(rtrim(detection_name, ' ')) AS name, nullif(lower(rtrim(audience_name, ' ')), '') AS rated_as
    FROM channel_map WHERE rtrim(detection_name, ' ') <> ''
), reached AS (
    SELECT name, name AS origin FROM entries
    UNION
    SELECT b.name, origin FROM reached JOIN entries a USING (name) JOIN entries b USING (rated_as)
), grouped AS (
    SELECT name, min(origin) AS group_name FROM reached GROUP BY name
), aired AS (
    SELECT lower(rtrim(media, ' ')) AS name, count(*) AS n
    FROM hits JOIN media_sources USING (media_id) WHERE visible GROUP BY 1
)
SELECT name AS detection_name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
       coalesce(sum(n) OVER (PARTITION BY group_name), 0)::BIGINT AS group_hits
FROM grouped LEFT JOIN aired USING (name)
