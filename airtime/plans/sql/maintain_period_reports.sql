-- The reports of each period, from its minutes alone. A period and a client pass as one owner.
-- uses: build_minute_fact
WITH dated AS (
    SELECT * REPLACE ({'period_type': period_type, 'period_start': period_start, 'client_id': client_id} AS client_id)
    FROM (SELECT *, unnest(['day', 'week', 'month', 'total']) AS period_type,
                 unnest([event_minute, date_trunc('week', event_minute), date_trunc('month', event_minute), NULL])::DATE AS period_start
          FROM build_minute_fact)
), reports AS (
    WITH build_minute_fact AS (FROM dated)
    SELECT * FROM ({{build_reports}})
)
SELECT client_id.period_type, client_id.period_start, * REPLACE (client_id.client_id AS client_id) FROM reports
