-- Per current OPEN ticket: profile LTV, plan and gateway, newest signup location, and the customer's open count.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), c AS (
  SELECT *, lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS em FROM cur
), acc AS (
  SELECT * FROM (SELECT *, lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS em,
                        row_number() OVER (PARTITION BY lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) ORDER BY user_id DESC) AS r
                 FROM accounts) WHERE r = 1
), su AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at DESC, country DESC NULLS LAST, region DESC NULLS LAST, city DESC NULLS LAST) AS r FROM signups) WHERE r = 1
), oc AS (
  SELECT em, count(*) AS n FROM c
  WHERE lower(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'open' AND em IS NOT NULL AND em <> ''
  GROUP BY em
)
SELECT c.ticket_id, nullif(c.em, '') AS email, acc.custom_fields.user_revenue AS ltv, acc.custom_fields.current_subscription AS plan,
       acc.custom_fields.subscription_gateway AS gateway,
       CASE WHEN su.email IS NOT NULL THEN coalesce(su.country, '') || ' / ' || coalesce(su.city, '') || ', ' || coalesce(su.region, '') END AS location,
       coalesce(oc.n, 0) AS open_count
FROM c LEFT JOIN acc ON acc.em = c.em LEFT JOIN su ON su.email = c.email LEFT JOIN oc ON oc.em = c.em
WHERE upper(regexp_replace(c.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = 'OPEN'
