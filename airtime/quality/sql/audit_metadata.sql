-- Per client and needed field, the assets with no, a blank, one or several values.
WITH wanted AS (
    SELECT client_id, asset_id,
           unnest(['sports', 'disciplines', 'events', 'medal_ceremony', 'source_start', 'source_stop']) AS field_name
    FROM source_assets JOIN hit_params USING (params_id)
    WHERE client_id IS NOT NULL
), typed AS (
    SELECT asset_id, lower(rtrim(field_name, ' ')) AS field_name, lower(rtrim(input_value, ' ')) AS text
    FROM metadata_values JOIN metadata_fields USING (field_id)
), per_asset AS (
    SELECT client_id, asset_id, field_name, count(DISTINCT text) AS texts, max(text) AS text
    FROM wanted LEFT JOIN typed USING (asset_id, field_name)
    GROUP BY ALL
)
SELECT client_id, field_name, count(*) AS assets, count(*) FILTER (texts = 0) AS missing,
       count(*) FILTER (texts = 1 AND text = '') AS blank,
       count(*) FILTER (texts = 1 AND text <> '') AS single, count(*) FILTER (texts > 1) AS conflicting
FROM per_asset
GROUP BY ALL
