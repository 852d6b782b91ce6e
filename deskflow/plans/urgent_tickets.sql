-- Current SOS-tagged, live, unassigned OPEN / PENDING tickets whose latest SOS tag is within the last 60 minutes.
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
  AND tg.tagged_at >= TIMESTAMPTZ '2025-12-31 23:00:00+00' AND tg.tagged_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
