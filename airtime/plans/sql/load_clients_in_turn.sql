-- The minute fact after loading clients by ascending id: each slot's turns, played one by one.
-- uses: client_winners
WITH RECURSIVE turns AS (
    SELECT *, row_number() OVER (PARTITION BY slot ORDER BY client_id) AS turn
    FROM (SELECT *, dense_rank() OVER (
              ORDER BY lower(rtrim(market, ' ')), lower(rtrim(channel, ' ')), event_minute) AS slot
          FROM client_winners)
), played AS (
    SELECT DISTINCT slot, 0::BIGINT AS turn, NULL::BIGINT AS holder, NULL::BIGINT AS held FROM turns
    UNION ALL
    SELECT t.slot, t.turn,
           CASE WHEN held >= detection_seconds THEN holder WHEN local_stop <> event_minute THEN client_id END,
           CASE WHEN held >= detection_seconds THEN held WHEN local_stop <> event_minute THEN detection_seconds END
    FROM played p JOIN turns t ON t.slot = p.slot AND t.turn = p.turn + 1
), outcome AS (
    SELECT slot, holder AS client_id FROM played QUALIFY turn = max(turn) OVER (PARTITION BY slot)
)
SELECT market, channel, event_minute, client_id, hit_id, asset_id, detection_seconds, average_audience
FROM turns JOIN outcome USING (slot, client_id)
