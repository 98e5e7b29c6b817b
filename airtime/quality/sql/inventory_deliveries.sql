-- What each folder of the file store holds at any depth below it.
WITH files AS (
    SELECT 'store/' || file_path AS path, octet_length(content) AS size,
           size > 0 AND file_path > min(file_path) OVER (PARTITION BY content) AS is_resent
    FROM rating_files
), placed AS (
    SELECT *, unnest(range(1, len(string_split(path, '/'))))::INTEGER AS depth FROM files
)
SELECT array_to_string(string_split(path, '/')[:depth], '/') AS folder, depth,
       count(*) FILTER (path ILIKE '%.xlsx') AS workbooks,
       count(*) FILTER (path ILIKE '%.txt') AS text_files,
       count(*) - workbooks - text_files AS other_files,
       count(*) FILTER (contains(path, '/_') OR contains(path, '/.')) AS hidden_files,
       count(*) FILTER (size = 0) AS empty_files,
       count(*) FILTER (is_resent) AS resent_files,
       sum(size)::BIGINT AS size_bytes
FROM placed GROUP BY folder, depth
