-- The minutes in which the fact of all hits differs from that of the early ones.
-- uses: early_minute_fact, build_minute_fact
SELECT lower(rtrim(coalesce(o.market, n.market), ' ')) AS market,
       lower(rtrim(coalesce(o.channel, n.channel), ' ')) AS channel,
       coalesce(o.event_minute, n.event_minute) AS event_minute,
       CASE WHEN o.hit_id IS NULL THEN 'insert' WHEN n.hit_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.client_id AS old_client_id, o.hit_id AS old_hit_id, o.detection_seconds AS old_seconds,
       n.client_id AS new_client_id, n.hit_id AS new_hit_id, n.detection_seconds AS new_seconds
FROM early_minute_fact o
FULL JOIN build_minute_fact n
    ON o.event_minute = n.event_minute
   AND lower(rtrim(o.market, ' ')) IS NOT DISTINCT FROM lower(rtrim(n.market, ' '))
   AND lower(rtrim(o.channel, ' ')) IS NOT DISTINCT FROM lower(rtrim(n.channel, ' '))
WHERE [o.client_id, o.hit_id, o.detection_seconds] IS DISTINCT FROM [n.client_id, n.hit_id, n.detection_seconds]
