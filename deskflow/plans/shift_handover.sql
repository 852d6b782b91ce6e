-- Per eight-hour local shift: customer messages, human replies and repliers, and tickets that end it waiting for a reply.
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
), m AS (
  SELECT DISTINCT ON (message_id) message_id, ticket_id, timezone('Asia/Kolkata', ts) AS ts, author, CASE WHEN author = 'System' OR metadata.origin IS NOT NULL THEN 'automated' WHEN direction = 'in' THEN 'customer' ELSE 'human' END AS kind
  FROM ticket_messages WHERE type = 'message' AND ticket_id IN (SELECT ticket_id FROM cur)
), slots AS (
  SELECT unnest(generate_series((SELECT time_bucket(INTERVAL 8 HOUR, min(ts), TIMESTAMP '2000-01-01') FROM m), TIMESTAMP '2025-12-31 16:00:00', INTERVAL 8 HOUR)) AS s
), talk AS (
  SELECT s, ticket_id, max(ts) FILTER (WHERE kind = 'customer') AS asked, max(ts) FILTER (WHERE kind = 'human') AS answered
  FROM slots JOIN m ON m.ts < s + INTERVAL 8 HOUR GROUP BY s, ticket_id
), state AS (
  SELECT s, ticket_id, arg_max(coalesce(status, '-'), seq) AS status FROM slots JOIN tl ON timezone('Asia/Kolkata', tl.ts) < s + INTERVAL 8 HOUR GROUP BY s, ticket_id
), waiting AS (
  SELECT s, count(*) AS n FROM talk LEFT JOIN state USING (s, ticket_id)
  WHERE asked IS NOT NULL AND (answered IS NULL OR answered < asked) AND coalesce(status, '-') <> 'CLOSED' GROUP BY s
), counts AS (
  SELECT time_bucket(INTERVAL 8 HOUR, ts, TIMESTAMP '2000-01-01') AS s, count(*) FILTER (WHERE kind = 'customer') AS c, count(*) FILTER (WHERE kind = 'human') AS h,
         count(DISTINCT author) FILTER (WHERE kind = 'human') AS r
  FROM m GROUP BY 1
)
SELECT CAST(s AS DATE) AS day, CAST(hour(s) AS INTEGER) AS shift, coalesce(c, 0) AS customer_messages, coalesce(h, 0) AS human_replies,
       coalesce(r, 0) AS repliers, coalesce(n, 0) AS waiting
FROM slots LEFT JOIN counts USING (s) LEFT JOIN waiting USING (s)
