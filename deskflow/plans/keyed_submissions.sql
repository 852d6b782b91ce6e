-- Form rows with a non-blank timestamp, keyed by SHA-1 of the raw 'submitted_at|form_email|vendor'.
SELECT sha1(coalesce(submitted_at, '') || '|' || coalesce(form_email, '') || '|' || coalesce(vendor, '')) AS row_key,
       submitted_at, form_email, vendor
FROM vendor_forms
WHERE regexp_replace(coalesce(submitted_at, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> ''
