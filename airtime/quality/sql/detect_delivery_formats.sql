-- The formats that most records of each text file fit. Text fits if it is written back unchanged.
-- uses: read_rating_text
WITH counted AS (
    SELECT file_path, count(*) AS records,
           [count(*) FILTER (strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d') = day),
            count(*) FILTER (strftime(try_strptime(day, '%Y%m%d'), '%Y%m%d') = day),
            count(*) FILTER (strftime(try_strptime(day, '%d/%m/%Y'), '%d/%m/%Y') = day),
            count(*) FILTER (strftime(try_strptime(day, '%m/%d/%Y'), '%m/%d/%Y') = day),
            count(*) FILTER (strftime(try_strptime(day, '%d.%m.%Y'), '%d.%m.%Y') = day)] AS dates,
           [count(*) FILTER (strftime(try_strptime(clock, '%H:%M'), '%H:%M') = clock),
            count(*) FILTER (strftime(try_strptime(clock, '%H:%M:%S'), '%H:%M:%S') = clock),
            count(*) FILTER (strftime(try_strptime(clock, '%H%M'), '%H%M') = clock)] AS times
    FROM (SELECT file_path, trim(date_text, ' ') AS day, trim(time_text, ' ') AS clock FROM read_rating_text)
    GROUP BY file_path
), best AS (
    SELECT *, nullif(list_max(dates), 0) AS most_dates, nullif(list_max(times), 0) AS most_times FROM counted
)
SELECT file_path, records,
       ['yyyy-MM-dd', 'yyyyMMdd', 'dd/MM/yyyy', 'MM/dd/yyyy', 'dd.MM.yyyy'][list_position(dates, most_dates)] AS date_fmt,
       list_max(dates) AS date_fits,
       greatest(len([1 FOR fits IN dates IF fits = most_dates]) - 1, 0)::INTEGER AS date_rivals,
       ['HH:mm', 'HH:mm:ss', 'HHmm'][list_position(times, most_times)] AS time_fmt,
       list_max(times) AS time_fits,
       greatest(len([1 FOR fits IN times IF fits = most_times]) - 1, 0)::INTEGER AS time_rivals
FROM best
