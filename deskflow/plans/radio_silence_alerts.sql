-- Silent customers' open tickets with number, level, multi-open flag and the largest matching account LTV.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), o AS (
  SELECT ticket_id, num, level, created_at, lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email
  FROM cur WHERE upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'OPEN'
), lm AS (SELECT ticket_id, max(ts) AS last_msg FROM ticket_messages GROUP BY ticket_id),
t AS (
  SELECT o.email, o.ticket_id, o.num, o.level,
         (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(coalesce(lm.last_msg, o.created_at))) // 3600000000 AS hours_silent
  FROM o LEFT JOIN lm USING (ticket_id) WHERE o.email IS NOT NULL AND o.email <> ''
), c AS (
  SELECT *, hours_silent > 24 AS is_silent, count(*) OVER (PARTITION BY email) AS open_count,
         bool_or(hours_silent > 24) OVER (PARTITION BY email) AS any_silent FROM t
), acc AS (
  SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email, max(ltv_usd) AS ltv
  FROM accounts GROUP BY 1
)
SELECT c.email, c.ticket_id, c.num, c.level, c.hours_silent, c.is_silent, c.open_count, c.open_count >= 3 AS user_multi_open, acc.ltv
FROM c LEFT JOIN acc USING (email) WHERE c.any_silent OR c.open_count >= 3
