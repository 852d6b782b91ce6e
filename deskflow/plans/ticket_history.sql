-- Periods in which a ticket's status, level, team and assignee stayed the same.
WITH v AS (
  SELECT DISTINCT ON (ticket_id, source_timestamp) ticket_id, source_timestamp AS valid_from,
         nullif(nullif(upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), ''), '-') AS status,
         nullif(nullif(upper(regexp_replace(level, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), ''), '-') AS level,
         nullif(nullif((regexp_replace(team_id, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), ''), '-') AS team_id,
         nullif(nullif((regexp_replace(assigned_agent_id, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), ''), '-') AS assigned_agent_id
  FROM ticket_versions
), changed AS (
  SELECT *, lag(row(status, level, team_id, assigned_agent_id)) OVER (PARTITION BY ticket_id ORDER BY valid_from) AS old FROM v
)
SELECT ticket_id, valid_from, lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY valid_from) AS valid_to, status, level, team_id, assigned_agent_id
FROM changed WHERE old IS NULL OR row(status, level, team_id, assigned_agent_id) IS DISTINCT FROM old
