-- Audit rows of each keyed submission: the 20 fields in four groups (trimmed, blank as '-') and the document
-- fields that hold a link.
WITH k AS (
  SELECT DISTINCT ON (row_key) * FROM (
    SELECT sha1(coalesce(submitted_at, '') || '|' || coalesce(form_email, '') || '|' || coalesce(vendor, '')) AS row_key, *
    FROM vendor_forms
    WHERE regexp_replace(coalesce(submitted_at, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '')
)
  SELECT row_key, 'vendor' AS grp, 'vendor' AS field, CASE WHEN regexp_replace(coalesce(vendor, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(vendor, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'vendor' AS grp, 'vendor_nature' AS field, CASE WHEN regexp_replace(coalesce(vendor_nature, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(vendor_nature, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'vendor' AS grp, 'tax_id' AS field, CASE WHEN regexp_replace(coalesce(tax_id, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(tax_id, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'vendor' AS grp, 'cadence' AS field, CASE WHEN regexp_replace(coalesce(cadence, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(cadence, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'vendor' AS grp, 'status' AS field, CASE WHEN regexp_replace(coalesce(status, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(status, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'contact' AS grp, 'form_email' AS field, CASE WHEN regexp_replace(coalesce(form_email, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(form_email, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'contact' AS grp, 'account_email' AS field, CASE WHEN regexp_replace(coalesce(account_email, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(account_email, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'contact' AS grp, 'contact_name' AS field, CASE WHEN regexp_replace(coalesce(contact_name, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(contact_name, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'contact' AS grp, 'contact_phone' AS field, CASE WHEN regexp_replace(coalesce(contact_phone, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(contact_phone, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'contact' AS grp, 'address' AS field, CASE WHEN regexp_replace(coalesce(address, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(address, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'contact' AS grp, 'city' AS field, CASE WHEN regexp_replace(coalesce(city, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(city, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'contact' AS grp, 'state' AS field, CASE WHEN regexp_replace(coalesce(state, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(state, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'contact' AS grp, 'pincode' AS field, CASE WHEN regexp_replace(coalesce(pincode, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(pincode, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'bank' AS grp, 'bank_name' AS field, CASE WHEN regexp_replace(coalesce(bank_name, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(bank_name, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'bank' AS grp, 'account_number' AS field, CASE WHEN regexp_replace(coalesce(account_number, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(account_number, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'bank' AS grp, 'ifsc' AS field, CASE WHEN regexp_replace(coalesce(ifsc, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(ifsc, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'bank' AS grp, 'pan' AS field, CASE WHEN regexp_replace(coalesce(pan, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(pan, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'signatory' AS grp, 'signatory_name' AS field, CASE WHEN regexp_replace(coalesce(signatory_name, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(signatory_name, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'signatory' AS grp, 'signatory_title' AS field, CASE WHEN regexp_replace(coalesce(signatory_title, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(signatory_title, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'signatory' AS grp, 'registration_type' AS field, CASE WHEN regexp_replace(coalesce(registration_type, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') = '' THEN '-' ELSE regexp_replace(coalesce(registration_type, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') END AS value FROM k
  UNION ALL
  SELECT row_key, 'documents', 'doc_tax_certificate', regexp_replace(coalesce(doc_tax_certificate, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') FROM k WHERE starts_with(regexp_replace(coalesce(doc_tax_certificate, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'), 'http')
  UNION ALL
  SELECT row_key, 'documents', 'doc_cancelled_cheque', regexp_replace(coalesce(doc_cancelled_cheque, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') FROM k WHERE starts_with(regexp_replace(coalesce(doc_cancelled_cheque, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'), 'http')
  UNION ALL
  SELECT row_key, 'documents', 'doc_pan_card', regexp_replace(coalesce(doc_pan_card, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') FROM k WHERE starts_with(regexp_replace(coalesce(doc_pan_card, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'), 'http')
  UNION ALL
  SELECT row_key, 'documents', 'doc_agreement', regexp_replace(coalesce(doc_agreement, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') FROM k WHERE starts_with(regexp_replace(coalesce(doc_agreement, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'), 'http')
  UNION ALL
  SELECT row_key, 'documents', 'doc_other', regexp_replace(coalesce(doc_other, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') FROM k WHERE starts_with(regexp_replace(coalesce(doc_other, ''), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g'), 'http')
