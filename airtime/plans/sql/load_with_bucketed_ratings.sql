-- How the ratings are stored changes nothing that is published.
-- uses: full_load
FROM full_load
