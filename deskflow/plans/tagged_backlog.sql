-- Current L3 tickets, OPEN or PENDING, tagged l3-review.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
)
SELECT ticket_id, num, status, level, created_at FROM cur
WHERE upper(regexp_replace(level, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'L3'
  AND upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('OPEN', 'PENDING')
  AND coalesce(list_contains(tags, 'l3-review'), false)
