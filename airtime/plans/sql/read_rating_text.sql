-- The non-empty lines of the ratings text files, for files that are valid UTF-8.
WITH files AS (
    SELECT file_path, string_split(replace(decode(content), E'\r\n', E'\n'), E'\n') AS lines
    FROM rating_files
    WHERE starts_with(file_path, 'output/') AND ends_with(lower(file_path), '.txt')
), lines AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line, '"([^"\\]|\\.)*"(,"([^"\\]|\\.)*"){7}', 's') THEN [
               nullif(regexp_replace(field, '\\(.)', '\1', 'gs'), '')
               FOR field IN regexp_extract_all(line, '"((?:[^"\\]|\\.)*)"', 1, 's')] END AS fields
    FROM lines WHERE line <> ''
)
SELECT file_path, line_no, fields[1] AS id, fields[2] AS territory, fields[3] AS channel,
       fields[4] AS date_text, fields[5] AS time_text, fields[6] AS audience_text,
       fields[7] AS rating_text, fields[8] AS share_text, if(fields IS NULL, line, NULL) AS bad_line
FROM parsed
