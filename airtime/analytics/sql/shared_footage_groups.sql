-- Groups of assets connected by having been detected over at least two identical spans.
-- uses: distinct_airings
WITH RECURSIVE known AS (
    SELECT * FROM distinct_airings SEMI JOIN source_assets USING (asset_id)
), linked AS (
    SELECT a.asset_id, b.asset_id AS other
    FROM known a JOIN known b USING (media_id, utc_start, utc_stop)
    WHERE a.asset_id <> b.asset_id
    GROUP BY ALL HAVING count(*) >= 2
), reached AS (
    SELECT asset_id, asset_id AS origin FROM source_assets
    UNION
    SELECT other, origin FROM reached JOIN linked USING (asset_id) WHERE origin < other
), grouped AS (
    SELECT asset_id, min(origin) AS group_id FROM reached GROUP BY asset_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.asset_id = grouped.asset_id) AS links
FROM grouped
