-- Fallback LTV per customer from the newest analysis whose text names an amount.
WITH a AS (
  SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email,
         analysis_id, created_at,
         coalesce(
           nullif(regexp_extract(payload, '(?i)LTV[^0-9$]{0,14}\$?\s*(?:USD\s*)?\$?\s*([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?)', 1), ''),
           nullif(regexp_extract(payload, '(?i)USD\s*\$?\s*([0-9,]*[0-9][0-9,]*\.[0-9]{2})', 1), ''),
           nullif(regexp_extract(payload, '(?i)\$\s*([0-9,]*[0-9][0-9,]*\.[0-9]{2})\s*USD', 1), '')) AS amt
  FROM analyses
), f AS (
  SELECT email, analysis_id, created_at, TRY_CAST(replace(amt, ',', '') AS DECIMAL(18, 2)) AS ltv FROM a
  WHERE email IS NOT NULL AND email <> '' AND amt IS NOT NULL
)
SELECT email, ltv, analysis_id FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at DESC, analysis_id) AS r FROM f WHERE ltv IS NOT NULL
) WHERE r = 1
