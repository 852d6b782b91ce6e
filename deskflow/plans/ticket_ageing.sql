-- Local age in days and idle days since the last outbound message, for OPEN / PENDING tickets.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), lo AS (
  SELECT ticket_id, max(ts) AS last_outbound FROM ticket_messages WHERE direction = 'out' GROUP BY ticket_id
)
SELECT c.ticket_id,
       CAST(date_diff('day', CAST(timezone('Asia/Kolkata', c.created_at) AS DATE),
                      CAST(timezone('Asia/Kolkata', TIMESTAMPTZ '2026-01-01 00:00:00+00') AS DATE)) AS INTEGER) AS age_days,
       lo.last_outbound,
       CASE WHEN lo.last_outbound IS NOT NULL THEN
         greatest(CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(lo.last_outbound)) / 86400000000.0) AS BIGINT), 0) END AS idle_days
FROM cur c LEFT JOIN lo USING (ticket_id)
WHERE upper(regexp_replace(c.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('OPEN', 'PENDING')
