-- Per customer with a ticket, the capped context of a briefing: all open tickets and the 8 newest closed ones
-- (newest first), the 10 newest analyses, and the 40 newest messages of each of the 4 newest open tickets, listed by
-- ticket, then time, then id.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), t AS (
  SELECT nullif(lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), '') AS email, ticket_id, created_at,
         lower(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) NOT IN ('closed', 'solved', 'resolved', 'done') OR status IS NULL AS is_open
  FROM cur
), tk AS (
  SELECT *, row_number() OVER (PARTITION BY email, is_open ORDER BY created_at DESC, ticket_id) AS r FROM t WHERE email IS NOT NULL
), open_l AS (
  SELECT email, list(ticket_id ORDER BY r) AS open_ids FROM tk WHERE is_open GROUP BY email
), closed_l AS (
  SELECT email, list(ticket_id ORDER BY r) AS closed_ids FROM tk WHERE NOT is_open AND r <= 8 GROUP BY email
), ana AS (
  SELECT email, list(analysis_id ORDER BY r) AS analysis_ids FROM (
    SELECT email, analysis_id, row_number() OVER (PARTITION BY email ORDER BY created_at DESC, analysis_id) AS r
    FROM (SELECT nullif(lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), '') AS email, analysis_id, created_at FROM analyses)
    WHERE email IN (SELECT email FROM tk))
  WHERE r <= 10 GROUP BY email
), m AS (
  SELECT DISTINCT message_id, ticket_id, ts FROM ticket_messages
), msgs AS (
  SELECT email, list(message_id ORDER BY tr, ts, message_id) AS message_ids FROM (
    SELECT o.email, o.r AS tr, m.message_id, m.ts,
           row_number() OVER (PARTITION BY m.ticket_id ORDER BY m.ts DESC, m.message_id DESC) AS mr
    FROM m JOIN tk o ON o.ticket_id = m.ticket_id AND o.is_open AND o.r <= 4)
  WHERE mr <= 40 GROUP BY email
)
SELECT e.email, coalesce(open_ids, CAST([] AS VARCHAR[])) AS open_ids, coalesce(closed_ids, CAST([] AS VARCHAR[])) AS closed_ids,
       coalesce(analysis_ids, CAST([] AS BIGINT[])) AS analysis_ids, coalesce(message_ids, CAST([] AS BIGINT[])) AS message_ids
FROM (SELECT DISTINCT email FROM tk) e LEFT JOIN open_l USING (email) LEFT JOIN closed_l USING (email)
LEFT JOIN ana USING (email) LEFT JOIN msgs USING (email)
