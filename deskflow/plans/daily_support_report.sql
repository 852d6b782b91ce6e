-- Per local day up to 2025-12-31: tickets in, closed and reopened, human replies, and the open and pending tickets at its end.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), tl AS (
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), ev AS (
  SELECT DISTINCT ON (event_id) * FROM ticket_events WHERE action = 'status_changed'
), rows AS (
  SELECT ticket_id, 'created' AS source, CAST(NULL AS BIGINT) AS event_id, created_at AS ts, 'OPEN' AS status, 0 AS o FROM cur
  UNION ALL
  SELECT e.ticket_id, 'event', e.event_id, e.created_at,
         CASE WHEN json_valid(e.new_value) AND json_type(e.new_value) = 'VARCHAR' THEN upper(json_extract_string(e.new_value, '$')) END,
         1
  FROM ev e WHERE e.ticket_id IN (SELECT ticket_id FROM cur)
)
SELECT ticket_id, CAST(row_number() OVER (PARTITION BY ticket_id ORDER BY ts, o, event_id) AS INTEGER) AS seq,
       source, event_id, ts, status
FROM rows
), days AS (
  SELECT CAST(unnest(generate_series((SELECT date_trunc('day', timezone('Asia/Kolkata', min(created_at))) FROM cur), TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
), l AS (SELECT *, CAST(timezone('Asia/Kolkata', ts) AS DATE) AS day FROM tl
), last AS (
  SELECT days.day, ticket_id, arg_max(coalesce(status, '-'), seq) AS status FROM days JOIN l ON l.day <= days.day GROUP BY days.day, ticket_id
), held AS (
  SELECT day, count(*) FILTER (WHERE status = 'OPEN') AS open_end, count(*) FILTER (WHERE status = 'PENDING') AS pending_end FROM last GROUP BY day
), ev AS (SELECT DISTINCT ON (event_id) *, CASE WHEN json_valid(new_value) AND json_type(new_value) = 'VARCHAR' THEN json_extract_string(new_value, '$') END AS v FROM ticket_events WHERE action = 'status_changed'
), hu AS (SELECT DISTINCT message_id, ts FROM ticket_messages WHERE type = 'message' AND CASE WHEN author = 'System' OR metadata.origin IS NOT NULL THEN 'automated' WHEN direction = 'in' THEN 'customer' ELSE 'human' END = 'human')
SELECT day, (SELECT count(*) FROM cur WHERE CAST(timezone('Asia/Kolkata', created_at) AS DATE) = days.day) AS incoming,
       (SELECT count(DISTINCT ticket_id) FROM l WHERE status = 'CLOSED' AND l.day = days.day) AS closed,
       (SELECT count(*) FROM ev WHERE old_value = '"CLOSED"' AND v <> 'CLOSED' AND ticket_id IN (SELECT ticket_id FROM cur)
          AND CAST(timezone('Asia/Kolkata', created_at) AS DATE) = days.day) AS reopened,
       (SELECT count(*) FROM hu WHERE CAST(timezone('Asia/Kolkata', ts) AS DATE) = days.day) AS human_replies,
       coalesce(open_end, 0) AS open_end, coalesce(pending_end, 0) AS pending_end
FROM days LEFT JOIN held USING (day)
