-- The coverage blocks, however the hits are cut into batches.
-- uses: coverage_blocks
SELECT * EXCLUDE (covered_seconds) FROM coverage_blocks
