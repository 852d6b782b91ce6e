-- New baseline per tracked customer: current statuses win, tickets gone from the current view keep their old one.
WITH v AS (
  SELECT ticket_id, source_timestamp,
         lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email,
         lower(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS st
  FROM ticket_versions WHERE ticket_id IS NOT NULL
), n AS (
  SELECT ticket_id, source_timestamp, email,
         CASE WHEN st IS NULL OR st = '' THEN 'unknown'
              WHEN st IN ('closed', 'solved', 'resolved', 'done') THEN 'closed'
              WHEN st IN ('open', 'pending', 'active', 'in_progress', 'reopened', 'needs_review') THEN 'open'
              ELSE st END AS status_norm
  FROM v
), base AS (
  SELECT email, ticket_id, status_norm FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
    FROM n WHERE source_timestamp <= TIMESTAMP '2025-12-01 00:00:00')
  WHERE rn = 1 AND email IS NOT NULL AND email <> ''
), cur AS (
  SELECT email, ticket_id, status_norm FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn FROM n)
  WHERE rn = 1 AND email IS NOT NULL AND email <> ''
), tracked AS (
  SELECT DISTINCT email FROM base
)
SELECT coalesce(c.email, b.email) AS email, coalesce(c.ticket_id, b.ticket_id) AS ticket_id,
       coalesce(c.status_norm, b.status_norm) AS status_norm, c.ticket_id IS NOT NULL AS from_current
FROM (SELECT cur.* FROM cur JOIN tracked t ON t.email = cur.email) c
FULL OUTER JOIN base b ON b.email = c.email AND b.ticket_id = c.ticket_id
