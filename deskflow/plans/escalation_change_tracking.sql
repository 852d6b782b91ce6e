-- Changes for customers tracked since the baseline instant: tickets new since then, or closed then and open
-- as of 2026-01-01 00:00 UTC.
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
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
    FROM n WHERE source_timestamp <= TIMESTAMP '2026-01-01 00:00:00')
  WHERE rn = 1 AND email IS NOT NULL AND email <> ''
), tracked AS (
  SELECT DISTINCT email FROM base
)
SELECT c.email, c.ticket_id,
       CASE WHEN b.ticket_id IS NULL THEN 'new' ELSE 'reopened' END AS change, c.status_norm AS status
FROM cur c JOIN tracked t ON t.email = c.email
LEFT JOIN base b ON b.email = c.email AND b.ticket_id = c.ticket_id
WHERE b.ticket_id IS NULL OR (b.status_norm = 'closed' AND c.status_norm = 'open')
