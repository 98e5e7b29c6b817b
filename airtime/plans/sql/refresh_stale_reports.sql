-- The reports over the minutes stored after the busiest client's reload, with what each client lost.
-- uses: reloaded_minute_fact
WITH losses AS (
    SELECT client_id, count(*) AS lost
    FROM (FROM early_minute_fact EXCEPT ALL FROM reloaded_minute_fact)
    ANTI JOIN busiest_client USING (client_id)
    WHERE lower(rtrim(channel, ' ')) IN ('aurvel one', 'tessomar sport')
    GROUP BY client_id
), reports AS (
    WITH build_minute_fact AS (FROM reloaded_minute_fact)
    SELECT * FROM ({{build_reports}})
)
SELECT reports.*, coalesce(lost, 0) AS lost_minutes FROM reports LEFT JOIN losses USING (client_id)
