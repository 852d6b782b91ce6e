-- Distinct currently OPEN member tickets per saved view; views without any count 0.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), o AS (
  SELECT ticket_id FROM cur
  WHERE upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'OPEN'
)
SELECT b.bucket_id, count(DISTINCT o.ticket_id) AS open_tickets
FROM (SELECT DISTINCT bucket_id FROM bucket_members) b
LEFT JOIN bucket_members m ON m.bucket_id = b.bucket_id
LEFT JOIN o ON o.ticket_id = m.ticket_id
GROUP BY b.bucket_id
