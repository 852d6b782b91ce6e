-- Per customer: tickets, finally closed tickets, p50 / p75 active open time with labels, reopen events.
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
), act AS (
  SELECT ticket_id,
         sum(CASE WHEN status = 'OPEN' AND end_ts IS NOT NULL THEN (epoch_us(end_ts) - epoch_us(ts)) // 1000000 ELSE 0 END) AS open_secs,
         arg_max_null(status, seq) AS final_status
  FROM sp GROUP BY ticket_id
), cust AS (
  SELECT ticket_id, lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email FROM cur
), re AS (
  SELECT ticket_id, count(*) AS n FROM ev
  WHERE old_value = '"CLOSED"' AND json_valid(new_value) AND json_type(new_value) = 'VARCHAR'
    AND json_extract_string(new_value, '$') <> 'CLOSED'
  GROUP BY ticket_id
), per AS (
  SELECT c.email, count(DISTINCT c.ticket_id) AS tickets,
         count(*) FILTER (WHERE a.final_status = 'CLOSED') AS closed_tickets,
         quantile_cont(a.open_secs, 0.5) FILTER (WHERE a.final_status = 'CLOSED') AS p50,
         quantile_cont(a.open_secs, 0.75) FILTER (WHERE a.final_status = 'CLOSED') AS p75,
         CAST(coalesce(sum(re.n), 0) AS BIGINT) AS reopen_events
  FROM cust c JOIN act a USING (ticket_id) LEFT JOIN re USING (ticket_id)
  WHERE c.email IS NOT NULL AND c.email <> ''
  GROUP BY c.email
)
SELECT email, tickets, closed_tickets, CAST(p50 AS DOUBLE) AS p50_open_secs, CAST(p75 AS DOUBLE) AS p75_open_secs,
       CASE WHEN p50 IS NULL THEN NULL WHEN p50 < 172800 THEN printf('%.1f h', round_even(p50 / 3600.0, 1)) ELSE printf('%.1f d', round_even(p50 / 86400.0, 1)) END AS p50_label,
       CASE WHEN p75 IS NULL THEN NULL WHEN p75 < 172800 THEN printf('%.1f h', round_even(p75 / 3600.0, 1)) ELSE printf('%.1f d', round_even(p75 / 86400.0, 1)) END AS p75_label,
       reopen_events
FROM per
