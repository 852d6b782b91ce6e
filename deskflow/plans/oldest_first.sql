-- Tagged L3 backlog ranked by local created date, then number, then id.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), tb AS (
  SELECT ticket_id, num, CAST(timezone('Asia/Kolkata', created_at) AS DATE) AS created_date FROM cur
  WHERE upper(regexp_replace(level, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'L3'
    AND upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('OPEN', 'PENDING')
    AND coalesce(list_contains(tags, 'l3-review'), false)
)
SELECT ticket_id, num, created_date,
       CAST(row_number() OVER (ORDER BY created_date ASC NULLS LAST, num ASC NULLS LAST, ticket_id) AS INTEGER) AS rank
FROM tb
