-- Creation row plus one row per distinct status-change event, numbered per ticket.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), ev AS (
  SELECT DISTINCT ON (event_id) * FROM ticket_events WHERE action = 'status_changed'
), rows AS (
  SELECT ticket_id, 'created' AS source, CAST(NULL AS BIGINT) AS event_id, created_at AS ts, 'OPEN' AS status, 0 AS o FROM cur
  UNION ALL
  SELECT e.ticket_id, 'event', e.event_id, e.created_at,
         CASE WHEN json_valid(e.new_value) AND json_type(e.new_value) = 'VARCHAR' THEN upper(json_extract_string(e.new_value, '$')) END,
         1
  FROM ev e WHERE e.ticket_id IN (SELECT ticket_id FROM cur)
)
SELECT ticket_id, CAST(row_number() OVER (PARTITION BY ticket_id ORDER BY ts, o, event_id) AS INTEGER) AS seq,
       source, event_id, ts, status
FROM rows
