-- Tagged L3 OPEN / PENDING backlog, oldest first, with local age and idle days.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), tb AS (
  SELECT ticket_id, num, upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS status, created_at FROM cur
  WHERE upper(regexp_replace(level, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'L3'
    AND upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('OPEN', 'PENDING')
    AND coalesce(list_contains(tags, 'l3-review'), false)
), lo AS (
  SELECT ticket_id, max(ts) AS last_outbound FROM ticket_messages WHERE direction = 'out' GROUP BY ticket_id
)
SELECT tb.ticket_id, tb.num, tb.status, CAST(timezone('Asia/Kolkata', tb.created_at) AS DATE) AS created_date,
       CAST(date_diff('day', CAST(timezone('Asia/Kolkata', tb.created_at) AS DATE), DATE '2026-01-01') AS INTEGER) AS age_days,
       lo.last_outbound,
       CASE WHEN lo.last_outbound IS NOT NULL THEN
         greatest(CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(lo.last_outbound)) / 86400000000.0) AS BIGINT), 0) END AS idle_days,
       CAST(row_number() OVER (ORDER BY tb.created_at, tb.num, tb.ticket_id) AS INTEGER) AS rank
FROM tb LEFT JOIN lo USING (ticket_id)
