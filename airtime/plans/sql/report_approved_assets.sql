-- The sport report when only approved assets exist.
-- uses: approved_assets
WITH source_assets AS (SELECT * FROM approved_assets)
SELECT * FROM ({{report_sport}})
