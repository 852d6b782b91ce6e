-- Newest fetched item per ticket, and whether it is to be inserted, updated or left.
WITH raw AS (
  SELECT CASE WHEN json_valid(body) THEN body ELSE regexp_extract(body, '(?m)^data:\s*(.*)$', 1) END AS js FROM service_pages
), arrays AS (
  SELECT CASE WHEN json_type(js) = 'ARRAY' THEN CAST(js AS JSON)
              WHEN json_type(js, '$.items') = 'ARRAY' THEN json_extract(js, '$.items') WHEN json_type(js, '$.tickets') = 'ARRAY' THEN json_extract(js, '$.tickets')
              WHEN json_type(js, '$.analyses') = 'ARRAY' THEN json_extract(js, '$.analyses') WHEN json_type(js, '$.results') = 'ARRAY' THEN json_extract(js, '$.results')
              WHEN json_type(js, '$.data') = 'ARRAY' THEN json_extract(js, '$.data') WHEN json_type(js, '$.rows') = 'ARRAY' THEN json_extract(js, '$.rows') END AS items
  FROM raw WHERE json_valid(js)
), item AS (SELECT unnest(CAST(items AS JSON[])) AS j FROM arrays
), ids AS (
  SELECT coalesce(nullif(trim(j->>'id'), ''), nullif(trim(j->>'_id'), ''), nullif(trim(j->>'ticket_id'), '')) AS ticket_id,
         TRY_CAST(j->>'num' AS BIGINT) AS num, j->>'status' AS status, TRY_CAST(j->>'updated_at' AS TIMESTAMPTZ) AS updated_at
  FROM item
), i AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, num DESC NULLS LAST, status DESC NULLS LAST) AS rn
                 FROM ids WHERE ticket_id IS NOT NULL) WHERE rn = 1
), v AS (SELECT ticket_id, max(source_timestamp) AS at_ts FROM ticket_versions GROUP BY ticket_id)
SELECT i.ticket_id, i.num, CASE WHEN lower(regexp_replace(i.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IS NULL OR lower(regexp_replace(i.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = '' THEN 'unknown' WHEN lower(regexp_replace(i.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('closed', 'solved', 'resolved', 'done') THEN 'closed'
            WHEN lower(regexp_replace(i.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) IN ('open', 'pending', 'active', 'in_progress', 'reopened', 'needs_review') THEN 'open' ELSE lower(regexp_replace(i.status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) END AS status_norm, i.updated_at,
       CASE WHEN v.ticket_id IS NULL THEN 'insert' WHEN i.updated_at > v.at_ts THEN 'update' ELSE 'none' END AS action
FROM i LEFT JOIN v USING (ticket_id)
