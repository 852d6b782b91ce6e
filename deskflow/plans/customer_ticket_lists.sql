-- Per silent customer: silent tickets by hours silent, other open tickets by number (only with 3 or more open),
-- 12 rows per section with the count left over, and the customer's longest silence.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), o AS (
  SELECT ticket_id, num, created_at, lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email
  FROM cur WHERE upper(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'OPEN'
), lm AS (SELECT ticket_id, max(ts) AS last_msg FROM ticket_messages GROUP BY ticket_id),
t AS (
  SELECT o.email, o.ticket_id, o.num,
         (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(coalesce(lm.last_msg, o.created_at))) // 3600000000 AS hours_silent
  FROM o LEFT JOIN lm USING (ticket_id) WHERE o.email IS NOT NULL AND o.email <> ''
), c AS (
  SELECT *, hours_silent > 24 AS is_silent, count(*) OVER (PARTITION BY email) AS open_count,
         bool_or(hours_silent > 24) OVER (PARTITION BY email) AS any_silent,
         max(hours_silent) OVER (PARTITION BY email) AS longest FROM t
), s AS (
  SELECT *, CASE WHEN is_silent THEN 'silent' ELSE 'other' END AS section FROM c
  WHERE (any_silent OR open_count >= 3) AND (is_silent OR open_count >= 3)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY email, section
                               ORDER BY CASE WHEN section = 'silent' THEN hours_silent ELSE 0 END DESC, num NULLS LAST, ticket_id) AS rank,
         count(*) OVER (PARTITION BY email, section) AS n
  FROM s
)
SELECT email, section, ticket_id, CAST(rank AS INTEGER) AS rank, CAST(greatest(n - 12, 0) AS BIGINT) AS overflow,
       CAST(longest AS BIGINT) AS longest
FROM r WHERE rank <= 12
