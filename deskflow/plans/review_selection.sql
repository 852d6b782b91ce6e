-- Next ticket for root-cause review: open or pending tickets of genuine customers with LTV of at least 1,000,
-- customers of 25,000 or more first, then tickets tagged for L3 review, then the rest; by LTV, then ticket id.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), acc AS (
  SELECT email, max(ltv_usd) AS ltv FROM (
    SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email, ltv_usd FROM accounts WHERE genuine AND ltv_usd >= 1000)
  WHERE email IS NOT NULL AND email <> '' GROUP BY email
), cand AS (
  SELECT c.ticket_id, c.num, a.ltv,
         CASE WHEN a.ltv >= 25000 THEN 'vip' WHEN coalesce(list_contains(c.tags, 'l3-review'), false) THEN 'l3'
              ELSE 'value' END AS tier
  FROM cur c JOIN acc a ON a.email = lower(regexp_replace(c.email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'))
  WHERE upper(regexp_replace(c.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('OPEN', 'PENDING')
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY CASE tier WHEN 'vip' THEN 0 WHEN 'l3' THEN 1 ELSE 2 END,
                                           ltv DESC, ticket_id) AS INTEGER) AS rank
  FROM cand
)
SELECT ticket_id, num, tier, ltv, rank FROM ranked WHERE rank <= 1
