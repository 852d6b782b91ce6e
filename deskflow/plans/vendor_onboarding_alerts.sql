-- New vendor form submissions with an empty ledger: one row per key of a non-blank submission. The sheet is read
-- as text, so an empty cell reads as ''.
WITH k AS (
  SELECT sha1(coalesce(submitted_at, '') || '|' || coalesce(form_email, '') || '|' || coalesce(vendor, '')) AS row_key,
         submitted_at, vendor, form_email, account_email
  FROM vendor_forms
  WHERE regexp_replace(coalesce(submitted_at, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> ''
)
SELECT DISTINCT row_key, coalesce(submitted_at, '') AS ts_raw, coalesce(vendor, '') AS vendor,
       coalesce(form_email, '') AS form_email, coalesce(account_email, '') AS account_email
FROM k
