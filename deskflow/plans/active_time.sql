-- Seconds in finished OPEN spans per ticket, and the status of its last timeline row.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), ev AS (
  SELECT DISTINCT ON (event_id) * FROM ticket_events WHERE action = 'status_changed'
), rows AS (
  SELECT ticket_id, CAST(NULL AS BIGINT) AS event_id, created_at AS ts, 'OPEN' AS status, 0 AS o FROM cur
  UNION ALL
  SELECT e.ticket_id, e.event_id, e.created_at,
         CASE WHEN json_valid(e.new_value) AND json_type(e.new_value) = 'VARCHAR' THEN upper(json_extract_string(e.new_value, '$')) END, 1
  FROM ev e WHERE e.ticket_id IN (SELECT ticket_id FROM cur)
), tl AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY ts, o, event_id) AS seq FROM rows
), sp AS (
  SELECT *, lead(ts) OVER (PARTITION BY ticket_id ORDER BY seq) AS end_ts FROM tl
)
SELECT ticket_id,
       CAST(sum(CASE WHEN status = 'OPEN' AND end_ts IS NOT NULL
                     THEN (epoch_us(end_ts) - epoch_us(ts)) // 1000000 ELSE 0 END) AS BIGINT) AS open_secs,
       arg_max_null(status, seq) AS final_status
FROM sp GROUP BY ticket_id
