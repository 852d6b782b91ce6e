-- Per local creation day and tier: tickets, first human replies after the tier's limit, tickets overdue without one, and the p75 reply time.
WITH seg AS (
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
), human AS (
  SELECT ticket_id, min(ts) AS ts FROM ticket_messages WHERE type = 'message' AND CASE WHEN author = 'System' OR metadata.origin IS NOT NULL THEN 'automated' WHEN direction = 'in' THEN 'customer' ELSE 'human' END = 'human' GROUP BY ticket_id
), r AS (
  SELECT CAST(timezone('Asia/Kolkata', created_at) AS DATE) AS day, tier, CASE tier WHEN 'L1' THEN 240 ELSE 480 END AS sla,
         (epoch_us(h.ts) - epoch_us(created_at)) / 60000000.0 AS frt,
         (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(created_at)) / 60000000.0 AS age
  FROM seg LEFT JOIN human h USING (ticket_id)
)
SELECT day, tier, count(*) AS tickets, count(*) FILTER (WHERE frt > sla) AS late, count(*) FILTER (WHERE frt IS NULL AND age > sla) AS unanswered,
       100.0 * count(*) FILTER (WHERE frt > sla) / count(*) AS late_pct, quantile_cont(frt, 0.75) AS frt_p75
FROM r GROUP BY day, tier
