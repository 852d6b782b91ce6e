WITH RECURSIVE rows AS (
  SELECT 'form:' || sha1(coalesce(submitted_at, '') || '|' || coalesce(form_email, '') || '|' || coalesce(vendor, '')) AS registration,
         account_email, tax_id, account_number
  FROM vendor_forms WHERE trim(submitted_at) <> ''
  UNION ALL
  SELECT 'archive:' || archive_id, account_email, NULL, NULL FROM vendor_archive
), keyed AS (
  SELECT DISTINCT registration, field, lower(trim(value)) AS value
  FROM (
    SELECT registration, 'email' AS field, account_email AS value FROM rows
    UNION ALL SELECT registration, 'tax', tax_id FROM rows
    UNION ALL SELECT registration, 'account', account_number FROM rows
  )
  WHERE lower(trim(value)) NOT IN ('', '-', 'n/a')
), pairs AS (
  SELECT DISTINCT a.registration AS a, b.registration AS b FROM keyed a JOIN keyed b USING (field, value)
), reached(registration, other) AS (
  SELECT DISTINCT registration, registration FROM rows
  UNION
  SELECT r.registration, p.b FROM reached r JOIN pairs p ON p.a = r.other
)
SELECT registration, min(other) AS vendor_id, count(*) AS registrations FROM reached GROUP BY registration
