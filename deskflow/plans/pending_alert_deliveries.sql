-- SOS and hygiene alerts of any age without an accepted receipt, with their channel, the day's thread, and who opens a missing one.
WITH sos AS (
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), tg AS (
  SELECT ticket_id, max(created_at) AS tagged_at FROM ticket_events
  WHERE action = 'tag_added' AND json_valid(new_value) AND json_type(new_value) = 'VARCHAR' AND json_extract_string(new_value, '$') = 'prod-sos'
  GROUP BY ticket_id
)
SELECT c.ticket_id, c.num, tg.tagged_at, strftime(timezone('Asia/Kolkata', tg.tagged_at), '%Y-%m-%d %H:%M') AS tagged_local,
       (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(tg.tagged_at)) // 60000000 AS mins_since_tagged
FROM cur c JOIN tg USING (ticket_id)
WHERE coalesce(list_contains(c.tags, 'prod-sos'), false) AND coalesce(c.live_production, false)
  AND (c.assigned_agent_id IS NULL OR regexp_replace(c.assigned_agent_id, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') IN ('', '-'))
  AND upper(regexp_replace(c.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('OPEN', 'PENDING')
), hygiene AS (
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), esc AS (
  SELECT ticket_id, created_at AS escalated_at,
         lower(regexp_replace(actor_email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS escalator_email
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY created_at DESC, event_id DESC) AS r
        FROM (SELECT DISTINCT ON (event_id) * FROM ticket_events WHERE action = 'escalated')) WHERE r = 1
), ag AS (
  SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS agent_email,
         CASE WHEN last_name IS NULL THEN first_name ELSE first_name || ' ' || last_name END AS agent_name FROM agents
), chk AS (
  SELECT c.ticket_id, e.escalator_email, e.escalated_at,
         regexp_replace(coalesce(c.team_id, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '' AS team_done,
         lower(regexp_replace(coalesce(c.chat_link, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) NOT IN ('', 'none', 'null', '-') AS link_done,
         EXISTS (SELECT 1 FROM ticket_messages m, ag WHERE ag.agent_email = e.escalator_email AND m.ticket_id = c.ticket_id
                 AND m.type = 'message' AND m.direction = 'out' AND m.ts >= e.escalated_at AND m.author = ag.agent_name) AS reply_done
  FROM cur c JOIN esc e USING (ticket_id)
  WHERE e.escalated_at <= TIMESTAMPTZ '2025-12-31 23:00:00+00'
)
SELECT ticket_id, escalator_email, escalated_at,
       concat_ws(', ', CASE WHEN NOT team_done THEN 'team' END, CASE WHEN NOT link_done THEN 'link' END, CASE WHEN NOT reply_done THEN 'reply' END) AS missing
FROM chk WHERE NOT (team_done AND link_done AND reply_done)
), alerts AS (
  SELECT 'sos:' || ticket_id AS message_key, ticket_id, 'C0SOSALERT' AS channel, tagged_at AS alert_at FROM sos
  UNION ALL
  SELECT 'hygiene:' || ticket_id, ticket_id, 'C0L3TEAM01', escalated_at FROM hygiene
), r AS (SELECT DISTINCT ON (receipt_id) * FROM send_receipts
), threads AS (
  SELECT DISTINCT ON (channel, thread_day) channel, thread_day AS day, thread_ts FROM r
  WHERE ok AND thread_ts IS NOT NULL ORDER BY channel, thread_day, attempted_at, receipt_id
), pending AS (
  SELECT a.*, t.thread_ts, (SELECT count(*) FROM r WHERE r.message_key = a.message_key) AS failed_attempts
  FROM (SELECT *, CAST(timezone('Asia/Kolkata', alert_at) AS DATE) AS day FROM alerts) a LEFT JOIN threads t USING (channel, day)
  WHERE a.message_key NOT IN (SELECT message_key FROM r WHERE ok)
)
SELECT message_key, ticket_id, channel, day, thread_ts, failed_attempts,
       thread_ts IS NULL AND row_number() OVER (PARTITION BY channel, day ORDER BY alert_at, message_key) = 1 AS opens_thread
FROM pending
