-- Current OPEN / PENDING tickets with cleaned status, assignee, team, chat link and number text.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), t AS (
  SELECT *, upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS st FROM cur
), names AS (
  SELECT agent_id, CASE WHEN last_name IS NULL THEN first_name ELSE first_name || ' ' || last_name END AS agent_name FROM agents
), teams AS (
  SELECT team_id, min(team_name) AS team_name FROM agents GROUP BY team_id
)
SELECT t.ticket_id, CAST(t.num AS VARCHAR) AS ticket_number, t.st AS status,
       coalesce(n.agent_name, 'Unassigned') AS assignee, coalesce(tm.team_name, 'Team Untagged') AS team,
       CASE WHEN t.chat_link IS NULL
              OR lower(regexp_replace(t.chat_link, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('none', 'null', '-')
            THEN '' ELSE regexp_replace(t.chat_link, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS chat_link,
       t.created_at
FROM t LEFT JOIN names n ON n.agent_id = t.assigned_agent_id LEFT JOIN teams tm ON tm.team_id = t.team_id
WHERE t.st IN ('OPEN', 'PENDING')
