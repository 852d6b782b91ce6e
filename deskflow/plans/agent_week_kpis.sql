WITH cur AS (
  SELECT ticket_id, arg_max(created_at, source_timestamp) AS created_at FROM ticket_versions GROUP BY ticket_id
), names AS (
  SELECT DISTINCT CASE WHEN last_name IS NULL THEN first_name ELSE first_name || ' ' || last_name END AS agent FROM agents
), replies AS (
  SELECT DISTINCT m.message_id, m.ticket_id, m.ts, m.author AS agent, c.created_at,
         CAST(date_trunc('week', timezone('Asia/Kolkata', m.ts)) AS DATE) AS wk
  FROM ticket_messages m JOIN cur c USING (ticket_id)
  WHERE m.type = 'message' AND m.author <> 'System' AND m.metadata.origin IS NULL
    AND m.direction IS DISTINCT FROM 'in' AND m.author IN (SELECT agent FROM names)
), firsts AS (
  SELECT agent, wk, count(*) AS first_replies,
         quantile_cont(epoch_us(ts) - epoch_us(created_at), 0.75) / 60000000.0 AS frt_p75
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY ts, message_id) AS n FROM replies)
  WHERE n = 1 GROUP BY agent, wk
), ratings AS (
  SELECT DISTINCT event_id, ticket_id, created_at AS rated_at, coalesce(new_value = '"good"', false) AS good
  FROM ticket_events WHERE action = 'csat_rated'
), credited AS (
  SELECT r.event_id, any_value(r.good) AS good, max_by(p.agent, (p.ts, p.message_id)) AS agent,
         CAST(date_trunc('week', timezone('Asia/Kolkata', any_value(r.rated_at))) AS DATE) AS wk
  FROM ratings r JOIN replies p ON p.ticket_id = r.ticket_id AND p.ts < r.rated_at
  GROUP BY r.event_id
), rated AS (
  SELECT agent, wk, count(*) AS csat_n, 100.0 * count(*) FILTER (good) / count(*) AS csat_pos FROM credited GROUP BY agent, wk
), replied AS (
  SELECT agent, wk, count(*) AS replies, count(DISTINCT ticket_id) AS tickets FROM replies GROUP BY agent, wk
)
SELECT agent, wk, coalesce(replies, 0) AS replies, coalesce(tickets, 0) AS tickets,
       coalesce(first_replies, 0) AS first_replies, frt_p75, coalesce(csat_n, 0) AS csat_n, csat_pos
FROM replied FULL JOIN rated USING (agent, wk) LEFT JOIN firsts USING (agent, wk)
