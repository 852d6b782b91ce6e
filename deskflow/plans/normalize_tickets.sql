-- Current tickets with status folded to closed / open / unknown and an open flag.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), s AS (
  SELECT ticket_id, email, status,
         lower(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS st
  FROM cur
)
SELECT ticket_id, email, status,
       CASE WHEN st IS NULL OR st = '' THEN 'unknown'
            WHEN st IN ('closed', 'solved', 'resolved', 'done') THEN 'closed'
            WHEN st IN ('open', 'pending', 'active', 'in_progress', 'reopened', 'needs_review') THEN 'open'
            ELSE st END AS status_norm,
       CASE WHEN st IN ('closed', 'solved', 'resolved', 'done') THEN false ELSE true END AS is_open
FROM s
