-- Open and pending tickets: teams per status with Core L3 and Platform first, then by name; tickets per team
-- never replied first, then by idle days descending, then by number.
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
  SELECT c.ticket_id, c.num, upper(regexp_replace(c.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS status, coalesce(tn.team_name, 'Team Untagged') AS team,
         CASE WHEN lo.last_outbound IS NOT NULL THEN
         greatest(CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(lo.last_outbound)) / 86400000000.0) AS BIGINT), 0) END AS idle_days
  FROM cur c LEFT JOIN lo USING (ticket_id) LEFT JOIN tn ON tn.team_id = c.team_id
  WHERE upper(regexp_replace(c.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('OPEN', 'PENDING')
)
SELECT ticket_id, status, team, idle_days,
       CAST(dense_rank() OVER (PARTITION BY status ORDER BY CASE team WHEN 'Core L3' THEN 1 WHEN 'Platform' THEN 2 ELSE 3 END, team) AS INTEGER) AS team_rank,
       CAST(row_number() OVER (PARTITION BY status, team ORDER BY idle_days DESC NULLS FIRST, num, ticket_id) AS INTEGER) AS rank
FROM b
