-- Accepted vendors whose cadence mentions 'recurring' and that have an account email.
SELECT DISTINCT lower(regexp_replace(account_email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS account_email, vendor
FROM vendor_forms
WHERE lower(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'accepted'
  AND contains(lower(coalesce(cadence, '')), 'recurring')
  AND regexp_replace(coalesce(account_email, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> ''
