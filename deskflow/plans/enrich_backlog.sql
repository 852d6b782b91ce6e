-- Tagged L3 backlog with assignee name, team name, stored chat link and last outbound time.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), tb AS (
  SELECT * FROM cur
  WHERE upper(regexp_replace(level, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'L3'
    AND upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('OPEN', 'PENDING')
    AND coalesce(list_contains(tags, 'l3-review'), false)
), lo AS (
  SELECT ticket_id, max(ts) AS last_outbound FROM ticket_messages WHERE direction = 'out' GROUP BY ticket_id
)
SELECT tb.ticket_id,
       (SELECT CASE WHEN a.last_name IS NULL THEN a.first_name ELSE a.first_name || ' ' || a.last_name END
        FROM agents a WHERE a.agent_id = tb.assigned_agent_id) AS assignee_name,
       (SELECT min(a.team_name) FROM agents a WHERE a.team_id = tb.team_id) AS team_name,
       tb.chat_link, lo.last_outbound
FROM tb LEFT JOIN lo USING (ticket_id)
