-- Tracker after one run from an empty tracker: each customer whose mail was briefed or repeated, with the thread
-- of its first registration, expiry 30 days after its last one, and whether that is after the newest mail.
-- The triage is computed as in escalation_triage.sql.
WITH tri AS (
  WITH c AS (SELECT DISTINCT * FROM chat_messages),
  m AS (
    SELECT channel, ts, text FROM c
    WHERE bot_id = 'B0MAILBOT1' AND contains(text, 'Escalation received') AND (thread_ts IS NULL OR thread_ts = ts)
  ), signed AS (
    SELECT DISTINCT channel, coalesce(thread_ts, ts) AS ts FROM c
    WHERE contains(text, '*1. Executive Summary*') OR contains(text, 'customer email not found')
       OR contains(text, 'already has an active thread') OR contains(text, 'no matching account or tickets found')
  ), a AS (
    SELECT channel, ts,
           list_transform(regexp_extract_all(text, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+'), lambda x: lower(x)) AS addrs,
           flatten(list_transform(regexp_extract_all(text, '(?im)From:[^\n]*'),
                                  lambda l: list_transform(regexp_extract_all(l, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+'), lambda x: lower(x)))) AS from_addrs
    FROM m
  ), e AS (
    SELECT channel, ts,
           list_filter(from_addrs, lambda x: NOT (split_part(x, '@', 2) = 'team.example.com' OR ends_with(split_part(x, '@', 2), '.team.example.com'))) AS ext_from,
           list_filter(addrs, lambda x: NOT (split_part(x, '@', 2) = 'team.example.com' OR ends_with(split_part(x, '@', 2), '.team.example.com'))) AS ext_all
    FROM a
  ), cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                   FROM ticket_versions) WHERE rn = 1
  ), known AS (
    SELECT DISTINCT k FROM (
      SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS k FROM cur
      UNION ALL
      SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) FROM analyses)
    WHERE k IS NOT NULL AND k <> ''
  ), j AS (
    SELECT e.channel, e.ts, coalesce(e.ext_from[1], e.ext_all[1]) AS email,
           EXISTS (SELECT 1 FROM signed s WHERE s.channel = e.channel AND s.ts = e.ts) AS answered
    FROM e
  ), k AS (
    SELECT j.*, j.email IN (SELECT k FROM known) AS is_known FROM j
  ), r AS (
    SELECT *, row_number() OVER (PARTITION BY email, (NOT answered AND email IS NOT NULL AND is_known) ORDER BY ts, channel) AS n
    FROM k
  )
  SELECT channel, ts, email,
         CASE WHEN answered THEN 'answered'
              WHEN email IS NULL THEN 'no_email'
              WHEN NOT is_known THEN 'no_account'
              WHEN n = 1 THEN 'brief'
              ELSE 'repeat' END AS outcome
  FROM r
), regs AS (
  SELECT email,
         coalesce(min(ts) FILTER (WHERE outcome = 'brief'), min(ts)) AS first_ts, max(ts) AS last_ts
  FROM tri WHERE outcome IN ('brief', 'repeat') AND email IS NOT NULL GROUP BY email
), newest AS (
  SELECT make_timestamp(CAST(CAST(max(ts) AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) AS as_of FROM chat_messages
  WHERE bot_id = 'B0MAILBOT1' AND contains(text, 'Escalation received')
)
SELECT email, first_ts AS thread_ts,
       make_timestamp(CAST(CAST(first_ts AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) AS registered_at,
       make_timestamp(CAST(CAST(last_ts AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) + INTERVAL 30 DAY AS expires_at,
       coalesce(make_timestamp(CAST(CAST(last_ts AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) + INTERVAL 30 DAY > (SELECT as_of FROM newest), false) AS active
FROM regs
