-- The source assets that were approved at least once.
SELECT * FROM source_assets
WHERE asset_id IN (
    SELECT asset_id FROM metadata_values JOIN metadata_fields USING (field_id)
    WHERE lower(rtrim(field_name, ' ')) = 'approval_status' AND lower(rtrim(input_value, ' ')) = 'approved')
