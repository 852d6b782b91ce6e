-- Per customer: open and total tickets, open ticket numbers, and the primary ticket's level.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), t AS (
  SELECT ticket_id, num, level, created_at,
         lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email,
         lower(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) NOT IN ('closed', 'solved', 'resolved', 'done')
           OR status IS NULL AS is_open
  FROM cur
), r AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY is_open DESC, created_at DESC, ticket_id) AS pr FROM t
  WHERE email IS NOT NULL AND email <> ''
)
SELECT email, count(*) FILTER (WHERE is_open) AS open_tickets, count(*) AS total_tickets,
       coalesce(list_sort(list(num) FILTER (WHERE is_open)), []) AS open_nums,
       max(ticket_id) FILTER (WHERE pr = 1) AS primary_ticket_id,
       max(level) FILTER (WHERE pr = 1) AS primary_level
FROM r GROUP BY email
