-- Count and sum (NULL amount as 0) per recurring vendor and stored currency; vendors without payments get 0, 0.
WITH v AS (
  SELECT DISTINCT lower(regexp_replace(account_email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS account_email, vendor
  FROM vendor_forms
  WHERE lower(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'accepted'
    AND contains(lower(coalesce(cadence, '')), 'recurring')
    AND regexp_replace(coalesce(account_email, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> ''
), u AS (
  SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS account_email, user_id FROM accounts
), p AS (
  SELECT * FROM payments WHERE direction = 'in' AND status = 'succeeded'
    AND created_at >= TIMESTAMPTZ '2025-11-30 18:30:00+00' AND created_at < TIMESTAMPTZ '2025-12-31 18:30:00+00'
), vp AS (
  SELECT v.account_email, v.vendor, paid.payment_id, paid.amount, paid.currency
  FROM v LEFT JOIN (SELECT u.account_email, p.* FROM u JOIN p USING (user_id)) paid USING (account_email)
)
SELECT account_email, vendor, CASE WHEN payment_id IS NOT NULL THEN currency END AS currency,
       count(payment_id) AS n_payments, CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE payment_id IS NOT NULL), 0) AS DECIMAL(28, 2)) AS total
FROM vp GROUP BY ALL
