-- The vendor sheet read as text: every row, empty cells as ''.
SELECT coalesce(submitted_at, '') AS submitted_at, coalesce(form_email, '') AS form_email,
       coalesce(account_email, '') AS account_email, coalesce(vendor, '') AS vendor,
       coalesce(cadence, '') AS cadence, coalesce(status, '') AS status
FROM vendor_forms
