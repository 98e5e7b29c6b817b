-- One wide row per asset that has a client and any metadata. The load time is left out.
WITH chosen AS (
    SELECT asset_id, lower(rtrim(field_name, ' ')) AS field,
           first(input_value ORDER BY lower(rtrim(input_value, ' ')) DESC NULLS LAST, input_value) AS text
    FROM metadata_values JOIN metadata_fields USING (field_id)
    GROUP BY ALL
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
                   THEN try_cast(trim(text, ' ') AS TIMESTAMP) END AS moment
    FROM chosen
)
SELECT asset_id, client_id, params_id,
       max(text) FILTER (field = 'sports') AS sport,
       max(text) FILTER (field = 'disciplines') AS discipline,
       max(text) FILTER (field = 'events') AS event,
       max(text) FILTER (field = 'medal_ceremony') AS medal_ceremony,
       max(moment) FILTER (field = 'source_start') AS source_start,
       max(moment) FILTER (field = 'source_stop') AS source_stop,
       last_changed_utc
FROM typed JOIN source_assets USING (asset_id) JOIN hit_params USING (params_id)
WHERE client_id IS NOT NULL
GROUP BY ALL
