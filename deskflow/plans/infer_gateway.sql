-- Gateway per account email: named in profile or analysis text (priority razorpay, stripe, paddle), else from region.
WITH acc AS (
  SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email,
         lower(custom_fields.subscription_gateway) AS txt,
         lower(regexp_replace(region, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('india', 'in') AS in_region
  FROM accounts
), txts AS (
  SELECT email, txt, coalesce(in_region, false) AS in_region FROM acc
  UNION ALL
  SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), lower(payload), false
  FROM analyses
), f AS (
  SELECT email,
         bool_or(coalesce(contains(txt, 'razorpay'), false)) AS rz, bool_or(coalesce(contains(txt, 'stripe'), false)) AS st,
         bool_or(coalesce(contains(txt, 'paddle'), false)) AS pd, bool_or(in_region) AS reg
  FROM txts WHERE email IN (SELECT email FROM acc WHERE email IS NOT NULL AND email <> '') GROUP BY email
)
SELECT email,
       CASE WHEN rz THEN 'razorpay' WHEN st THEN 'stripe' WHEN pd THEN 'paddle' WHEN reg THEN 'razorpay' END AS gateway,
       CASE WHEN rz OR st OR pd THEN false WHEN reg THEN true END AS inferred
FROM f
