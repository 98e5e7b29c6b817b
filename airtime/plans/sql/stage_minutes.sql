-- Claimed minutes, without the unsplit versions of hits that also have a split one.
-- uses: standalone_minutes, split_at_midnight
SELECT * EXCLUDE (is_half)
FROM standalone_minutes m
WHERE is_half OR NOT EXISTS (
    SELECT 1 FROM split_at_midnight s WHERE s.client_id = m.client_id AND s.hit_id = m.hit_id)
