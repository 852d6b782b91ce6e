-- Tagged L3 backlog per known assignee and team: counts by status, tickets never replied to, and the others' longest idle time.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), tagged AS (
  SELECT ticket_id, assigned_agent_id, team_id, upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS status FROM cur
  WHERE upper(regexp_replace(level, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'L3' AND coalesce(list_contains(tags, 'l3-review'), false)
), replied AS (SELECT ticket_id, max(ts) AS ts FROM ticket_messages WHERE direction = 'out' GROUP BY ticket_id
), teams AS (SELECT team_id, min(team_name) AS team_name FROM agents GROUP BY team_id)
SELECT a.agent_id, coalesce(m.team_name, 'Team Untagged') AS team,
       CASE WHEN a.agent_id IS NULL THEN 'Unassigned' WHEN a.last_name IS NULL THEN a.first_name ELSE a.first_name || ' ' || a.last_name END AS assignee,
       count(*) FILTER (WHERE t.status = 'OPEN') AS open_tickets, count(*) FILTER (WHERE t.status = 'PENDING') AS pending_tickets,
       count(*) FILTER (WHERE r.ts IS NULL) AS never_replied,
       max(greatest((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(r.ts)) // 86400000000, 0)) FILTER (WHERE r.ts IS NOT NULL) AS max_idle_days
FROM tagged t LEFT JOIN agents a ON a.agent_id = t.assigned_agent_id LEFT JOIN teams m ON m.team_id = t.team_id LEFT JOIN replied r USING (ticket_id)
WHERE t.status IN ('OPEN', 'PENDING')
GROUP BY 1, 2, 3
