-- Rows, exact repeats, rows without a parent, and newest time of each feed; fresh if at most a day old.
WITH f AS (
  SELECT 'ticket_versions' AS feed, (SELECT count(*) FROM ticket_versions) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_versions)) AS n_distinct,
         NULL AS orphans, (SELECT max(source_timestamp) FROM ticket_versions) AS newest
  UNION ALL
  SELECT 'ticket_events' AS feed, (SELECT count(*) FROM ticket_events) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_events)) AS n_distinct,
         (SELECT count(*) FROM ticket_events WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM ticket_versions)) AS orphans, (SELECT max(created_at) FROM ticket_events) AS newest
  UNION ALL
  SELECT 'ticket_messages' AS feed, (SELECT count(*) FROM ticket_messages) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_messages)) AS n_distinct,
         (SELECT count(*) FROM ticket_messages WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM ticket_versions)) AS orphans, (SELECT max(ts) FROM ticket_messages) AS newest
  UNION ALL
  SELECT 'analyses' AS feed, (SELECT count(*) FROM analyses) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM analyses)) AS n_distinct,
         (SELECT count(*) FROM analyses WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM ticket_versions)) AS orphans, (SELECT max(created_at) FROM analyses) AS newest
  UNION ALL
  SELECT 'payments' AS feed, (SELECT count(*) FROM payments) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS n_distinct,
         (SELECT count(*) FROM payments WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts)) AS orphans, (SELECT max(created_at) FROM payments) AS newest
  UNION ALL
  SELECT 'bookings' AS feed, (SELECT count(*) FROM bookings) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings)) AS n_distinct,
         NULL AS orphans, (SELECT max(created_at) FROM bookings) AS newest
  UNION ALL
  SELECT 'chat_messages' AS feed, (SELECT count(*) FROM chat_messages) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS n_distinct,
         NULL AS orphans, (SELECT make_timestamptz(CAST(CAST(max(ts) AS DECIMAL(28, 6)) * 1000000 AS BIGINT)) FROM chat_messages) AS newest
)
SELECT feed, n_rows, n_rows - n_distinct AS repeats, orphans, newest,
       coalesce(newest >= TIMESTAMPTZ '2025-12-31 00:00:00+00', false) AS fresh
FROM f
