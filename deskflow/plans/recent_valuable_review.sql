-- Of the 40 newest open tickets, the newest one whose customer has an account with LTV of at least 1,000.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), opened AS (
  SELECT * FROM cur
  WHERE lower(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) NOT IN ('closed', 'solved', 'resolved', 'done') OR status IS NULL
  ORDER BY created_at DESC, ticket_id LIMIT 40
), acc AS (
  SELECT email, max(ltv_usd) AS ltv FROM (SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email, ltv_usd FROM accounts)
  WHERE email IS NOT NULL AND email <> '' GROUP BY email
), ranked AS (
  SELECT o.ticket_id, o.num, a.ltv, o.created_at,
         CAST(row_number() OVER (ORDER BY o.created_at DESC, o.ticket_id) AS INTEGER) AS rank
  FROM opened o JOIN acc a ON a.email = lower(regexp_replace(o.email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'))
  WHERE a.ltv >= 1000
)
SELECT ticket_id, num, ltv, created_at, rank FROM ranked WHERE rank <= 1
