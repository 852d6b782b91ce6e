-- Backlog counts per (status, team), per status and overall.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), b AS (
  SELECT upper(regexp_replace(c.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS status,
         coalesce((SELECT min(a.team_name) FROM agents a WHERE a.team_id = c.team_id), 'Team Untagged') AS team
  FROM cur c
), k AS (SELECT * FROM b WHERE status IN ('OPEN', 'PENDING'))
SELECT 'team' AS level, status, team, count(*) AS tickets FROM k GROUP BY status, team
UNION ALL SELECT 'status', status, NULL, count(*) FROM k GROUP BY status
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM k
