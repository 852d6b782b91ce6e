-- Distinct OPEN tickets across the views whose labels are listed.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), labels AS (
  SELECT trim(unnest(string_split('Open – Billing, Open – Mobile, L3 queue, Unknown view', ','))) AS bucket_label
)
SELECT 'Open – Billing, Open – Mobile, L3 queue, Unknown view' AS sum_members, count(DISTINCT m.ticket_id) AS open_tickets
FROM bucket_members m JOIN labels USING (bucket_label) JOIN cur c ON c.ticket_id = m.ticket_id
WHERE upper(regexp_replace(c.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'OPEN'
