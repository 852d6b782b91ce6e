-- Runs of two or more local months without a payment, per recurring vendor, from the table's first month to December 2025.
WITH forms AS (
  SELECT account_email, vendor, cadence, status FROM vendor_forms UNION ALL SELECT account_email, vendor, cadence, status FROM vendor_archive
), vendors AS (
  SELECT DISTINCT lower(regexp_replace(account_email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS account_email, vendor FROM forms
  WHERE lower(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'accepted' AND contains(lower(coalesce(cadence, '')), 'recurring') AND regexp_replace(coalesce(account_email, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> ''
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', timezone('Asia/Kolkata', (SELECT min(created_at) FROM payments))),
                                     TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
), paid AS (
  SELECT lower(regexp_replace(a.email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS account_email, CAST(date_trunc('month', timezone('Asia/Kolkata', p.created_at)) AS DATE) AS month, max(p.created_at) AS paid_at
  FROM payments p JOIN accounts a USING (user_id) WHERE p.direction = 'in' AND p.status = 'succeeded' GROUP BY 1, 2
), unpaid AS (
  SELECT v.*, m.month, datediff('month', DATE '2000-01-01', m.month) - row_number() OVER (PARTITION BY v.account_email, v.vendor ORDER BY m.month) AS run
  FROM vendors v CROSS JOIN months m WHERE NOT EXISTS (SELECT 1 FROM paid p WHERE p.account_email = v.account_email AND p.month = m.month)
), gaps AS (
  SELECT account_email, vendor, min(month) AS gap_start, count(*) AS months, max(month) = DATE '2025-12-01' AS ongoing
  FROM unpaid GROUP BY account_email, vendor, run HAVING count(*) >= 2
)
SELECT *, (SELECT max(paid_at) FROM paid p WHERE p.account_email = gaps.account_email AND p.month < gap_start) AS last_paid_at FROM gaps
