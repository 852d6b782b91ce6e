-- Each recurring vendor's successful incoming payments in December 2025 (Asia/Kolkata); vendors without any kept.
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
)
SELECT v.account_email, v.vendor, paid.user_id, paid.payment_id, paid.created_at, paid.amount, paid.currency, paid.reference_id
FROM v LEFT JOIN (SELECT u.account_email, p.* FROM u JOIN p USING (user_id)) paid USING (account_email)
