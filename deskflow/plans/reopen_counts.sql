-- Per customer with a ticket: status changes from exactly "CLOSED" to another JSON string.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), cust AS (
  SELECT ticket_id, lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email FROM cur
), ev AS (
  SELECT DISTINCT ON (event_id) * FROM ticket_events WHERE action = 'status_changed'
), re AS (
  SELECT ticket_id, count(*) AS n FROM ev
  WHERE old_value = '"CLOSED"' AND json_valid(new_value) AND json_type(new_value) = 'VARCHAR'
    AND json_extract_string(new_value, '$') <> 'CLOSED'
  GROUP BY ticket_id
)
SELECT c.email, CAST(coalesce(sum(re.n), 0) AS BIGINT) AS reopen_events
FROM cust c LEFT JOIN re USING (ticket_id)
WHERE c.email IS NOT NULL AND c.email <> ''
GROUP BY c.email
