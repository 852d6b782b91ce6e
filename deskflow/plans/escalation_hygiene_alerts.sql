-- Hygiene alerts with an empty ledger: escalations 1-24 h old lacking a team, a chat link or an escalator reply,
-- with the local escalation date and each check.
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
  SELECT c.ticket_id, c.num, e.escalator_email, e.escalated_at,
         regexp_replace(coalesce(c.team_id, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '' AS team_done,
         lower(regexp_replace(coalesce(c.chat_link, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) NOT IN ('', 'none', 'null', '-') AS link_done,
         EXISTS (SELECT 1 FROM ticket_messages m, ag WHERE ag.agent_email = e.escalator_email AND m.ticket_id = c.ticket_id
                 AND m.type = 'message' AND m.direction = 'out' AND m.ts >= e.escalated_at AND m.author = ag.agent_name) AS reply_done
  FROM cur c JOIN esc e USING (ticket_id)
  WHERE e.escalated_at >= TIMESTAMPTZ '2025-12-31 00:00:00+00' AND e.escalated_at <= TIMESTAMPTZ '2025-12-31 23:00:00+00'
)
SELECT ticket_id, num, escalator_email, escalated_at, CAST(timezone('Asia/Kolkata', escalated_at) AS DATE) AS esc_date,
       team_done, link_done, reply_done,
       concat_ws(', ', CASE WHEN NOT team_done THEN 'team' END, CASE WHEN NOT link_done THEN 'link' END, CASE WHEN NOT reply_done THEN 'reply' END) AS missing
FROM chk WHERE NOT (team_done AND link_done AND reply_done)
