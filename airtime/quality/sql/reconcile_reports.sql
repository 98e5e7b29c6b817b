-- Each report level's grand total rows against the minute fact, per client.
-- uses: build_minute_fact, label_combinations, report_levels
WITH ways AS (
    SELECT prime_link, live_link, medal_link, count(*) AS n
    FROM label_combinations WHERE lower(rtrim(COLUMNS('_label$'), ' ')) = 'all'
    GROUP BY ALL
), fact AS (
    SELECT client_id, unnest([0, 1, 2, 3]) AS report_level, count(*) AS fact_minutes,
           coalesce(sum(n), 0)::BIGINT AS labelled_minutes, count(*) - count(n) AS unlabelled_minutes
    FROM build_minute_fact
    LEFT JOIN ways ON prime_link = lower(is_prime) AND live_link = lower(is_live)
                  AND medal_link = lower(rtrim(medal_ceremony, ' '))
    GROUP BY client_id
), reported AS (
    SELECT client_id, report_level, count(*) AS n, sum(broadcast_hours) AS hours
    FROM report_levels WHERE lower(rtrim(COLUMNS('^(is_prime|is_live|medal_ceremony)$'), ' ')) = 'all'
    GROUP BY ALL
)
SELECT client_id, report_level, coalesce(n, 0) AS report_rows,
       coalesce(hours, 0)::DECIMAL(18, 2) AS reported_hours, fact_minutes, labelled_minutes, unlabelled_minutes,
       (60 * coalesce(hours, 0) - labelled_minutes)::DECIMAL(18, 2) AS drift_minutes
FROM fact LEFT JOIN reported USING (client_id, report_level)
