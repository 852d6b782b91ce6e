-- Per current ticket: the customer's LTV cohort (A–D) and the ticket's tier (L1, L2, Expo).
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), acc AS (
  SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email, max(ltv_usd) AS ltv
  FROM accounts WHERE ltv_usd IS NOT NULL GROUP BY 1
), t AS (
  SELECT c.ticket_id, a.email, a.ltv, c.created_at,
         CASE WHEN a.ltv >= 10000 THEN 'A' WHEN a.ltv >= 5000 THEN 'B' WHEN a.ltv >= 1000 THEN 'C' WHEN a.ltv >= 300 THEN 'D' END AS cohort,
         CASE upper(regexp_replace(c.level, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'))
           WHEN 'L1' THEN 'L1' WHEN 'L2' THEN CASE WHEN coalesce(c.is_mobile, false) THEN 'Expo' ELSE 'L2' END END AS tier
  FROM cur c JOIN acc a ON a.email = lower(regexp_replace(c.email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'))
)
SELECT ticket_id, email, ltv, cohort, tier, created_at FROM t WHERE cohort IS NOT NULL AND tier IS NOT NULL
