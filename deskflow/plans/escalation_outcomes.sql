-- First escalation per ticket, the first close at or after it, and whether a reopen followed within 30 days (NULL: not known yet).
WITH ev AS (SELECT DISTINCT ON (event_id) *, CASE WHEN json_valid(new_value) AND json_type(new_value) = 'VARCHAR' THEN json_extract_string(new_value, '$') END AS v FROM ticket_events
), esc AS (
  SELECT DISTINCT ON (ticket_id) ticket_id, actor_email AS escalator, created_at AS escalated_at FROM ev
  WHERE action = 'escalated' ORDER BY ticket_id, created_at, event_id
), closed AS (
  SELECT ticket_id, escalator, escalated_at, (SELECT min(created_at) FROM ev WHERE ev.ticket_id = esc.ticket_id
    AND action = 'status_changed' AND upper(v) = 'CLOSED' AND created_at >= escalated_at) AS closed_at
  FROM esc
)
SELECT ticket_id, escalator, escalated_at, closed_at, (epoch_us(closed_at) - epoch_us(escalated_at)) / 3600000000.0 AS hours_to_close,
       CASE WHEN closed_at IS NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM ev WHERE ev.ticket_id = closed.ticket_id AND action = 'status_changed' AND old_value = '"CLOSED"'
                         AND v <> 'CLOSED' AND created_at > closed_at AND created_at <= closed_at + INTERVAL 30 DAY) THEN true
            WHEN closed_at + INTERVAL 30 DAY <= TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN false END AS reopened
FROM closed
