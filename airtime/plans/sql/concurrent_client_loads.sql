-- Loads that run at the same time publish what one load of all clients does.
-- uses: full_load
SELECT * FROM full_load
