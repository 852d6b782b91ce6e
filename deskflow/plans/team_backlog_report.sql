-- Tagged L3 open and pending backlog with team and assignee names, ranked stalest first within status and team
-- (never replied first, then idle days, then number), teams by name, with team and status counts.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), lo AS (
  SELECT ticket_id, max(ts) AS last_outbound FROM ticket_messages WHERE direction = 'out' GROUP BY ticket_id
), an AS (
  SELECT agent_id, CASE WHEN last_name IS NULL THEN first_name ELSE first_name || ' ' || last_name END AS agent_name FROM agents
), tn AS (
  SELECT team_id, min(team_name) AS team_name FROM agents GROUP BY team_id
), b AS (
  SELECT c.ticket_id, c.num, upper(regexp_replace(c.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS status,
         coalesce(tn.team_name, 'Team Untagged') AS team, coalesce(an.agent_name, 'Unassigned') AS assignee,
         CAST(date_diff('day', CAST(timezone('Asia/Kolkata', c.created_at) AS DATE), DATE '2026-01-01') AS INTEGER) AS age_days,
         CASE WHEN lo.last_outbound IS NOT NULL THEN
         greatest(CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(lo.last_outbound)) / 86400000000.0) AS BIGINT), 0) END AS idle_days
  FROM cur c LEFT JOIN lo USING (ticket_id)
  LEFT JOIN an ON an.agent_id = c.assigned_agent_id LEFT JOIN tn ON tn.team_id = c.team_id
  WHERE upper(regexp_replace(c.level, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'L3' AND upper(regexp_replace(c.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('OPEN', 'PENDING')
    AND coalesce(list_contains(c.tags, 'l3-review'), false)
)
SELECT ticket_id, num, status, team, assignee, age_days, idle_days,
       CAST(row_number() OVER (PARTITION BY status, team ORDER BY idle_days DESC NULLS FIRST, num, ticket_id) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY status ORDER BY team) AS INTEGER) AS team_rank,
       count(*) OVER (PARTITION BY status, team) AS team_count,
       count(*) OVER (PARTITION BY status) AS status_count
FROM b
