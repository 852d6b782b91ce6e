-- Briefing facts per customer (emails of accounts or current tickets): ticket counts, reopens and resolution
-- labels, signup location, LTV text and gateway. Statistics, analysis LTV and gateway are computed as in
-- customer_resolution_stats.sql, ltv_from_analyses.sql and infer_gateway.sql.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                 FROM ticket_versions) WHERE rn = 1
), people AS (
  SELECT DISTINCT email FROM (SELECT nullif(lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), '') AS email FROM accounts UNION ALL SELECT nullif(lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), '') FROM cur)
  WHERE email IS NOT NULL
), summary AS (
  SELECT nullif(lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), '') AS email,
         count(*) FILTER (WHERE lower(regexp_replace(status, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) NOT IN ('closed', 'solved', 'resolved', 'done') OR status IS NULL) AS open_tickets,
         count(*) AS total_tickets
  FROM cur WHERE nullif(lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), '') IS NOT NULL GROUP BY 1
), stats AS (
  WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_timestamp DESC) AS rn
                   FROM ticket_versions) WHERE rn = 1
  ), ev AS (
    SELECT DISTINCT ON (event_id) * FROM ticket_events WHERE action = 'status_changed'
  ), rows AS (
    SELECT ticket_id, CAST(NULL AS BIGINT) AS event_id, created_at AS ts, 'OPEN' AS status, 0 AS o FROM cur
    UNION ALL
    SELECT e.ticket_id, e.event_id, e.created_at,
           CASE WHEN json_valid(e.new_value) AND json_type(e.new_value) = 'VARCHAR' THEN upper(json_extract_string(e.new_value, '$')) END, 1
    FROM ev e WHERE e.ticket_id IN (SELECT ticket_id FROM cur)
  ), tl AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY ts, o, event_id) AS seq FROM rows
  ), sp AS (
    SELECT *, lead(ts) OVER (PARTITION BY ticket_id ORDER BY seq) AS end_ts FROM tl
  ), act AS (
    SELECT ticket_id,
           sum(CASE WHEN status = 'OPEN' AND end_ts IS NOT NULL THEN (epoch_us(end_ts) - epoch_us(ts)) // 1000000 ELSE 0 END) AS open_secs,
           arg_max_null(status, seq) AS final_status
    FROM sp GROUP BY ticket_id
  ), cust AS (
    SELECT ticket_id, lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS email FROM cur
  ), re AS (
    SELECT ticket_id, count(*) AS n FROM ev
    WHERE old_value = '"CLOSED"' AND json_valid(new_value) AND json_type(new_value) = 'VARCHAR'
      AND json_extract_string(new_value, '$') <> 'CLOSED'
    GROUP BY ticket_id
  ), per AS (
    SELECT c.email, count(DISTINCT c.ticket_id) AS tickets,
           count(*) FILTER (WHERE a.final_status = 'CLOSED') AS closed_tickets,
           quantile_cont(a.open_secs, 0.5) FILTER (WHERE a.final_status = 'CLOSED') AS p50,
           quantile_cont(a.open_secs, 0.75) FILTER (WHERE a.final_status = 'CLOSED') AS p75,
           CAST(coalesce(sum(re.n), 0) AS BIGINT) AS reopen_events
    FROM cust c JOIN act a USING (ticket_id) LEFT JOIN re USING (ticket_id)
    WHERE c.email IS NOT NULL AND c.email <> ''
    GROUP BY c.email
  )
  SELECT email, tickets, closed_tickets, CAST(p50 AS DOUBLE) AS p50_open_secs, CAST(p75 AS DOUBLE) AS p75_open_secs,
         CASE WHEN p50 IS NULL THEN NULL WHEN p50 < 172800 THEN printf('%.1f h', round_even(p50 / 3600.0, 1)) ELSE printf('%.1f d', round_even(p50 / 86400.0, 1)) END AS p50_label,
         CASE WHEN p75 IS NULL THEN NULL WHEN p75 < 172800 THEN printf('%.1f h', round_even(p75 / 3600.0, 1)) ELSE printf('%.1f d', round_even(p75 / 86400.0, 1)) END AS p75_label,
         reopen_events
  FROM per
), signup AS (
  SELECT email, country AS s_country, region AS s_region, city AS s_city FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at DESC, country DESC NULLS LAST, region DESC NULLS LAST,
                                                          city DESC NULLS LAST) AS r
    FROM (SELECT nullif(lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), '') AS email, created_at, country, region, city FROM signups) WHERE email IS NOT NULL)
  WHERE r = 1
), acc AS (
  SELECT * FROM (SELECT nullif(lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), '') AS email, region, country, ltv_usd, custom_fields,
                        row_number() OVER (PARTITION BY nullif(lower(regexp_replace(email, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g')), '') ORDER BY user_id DESC) AS r FROM accounts)
  WHERE r = 1 AND email IS NOT NULL
), altv AS (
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
), gw AS (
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
), j AS (
  SELECT p.email, su.open_tickets, su.total_tickets, st.reopen_events, st.p50_label, st.p75_label,
         sg.s_country, sg.s_region, sg.s_city, a.region, a.country, a.ltv_usd, a.custom_fields, al.ltv AS a_ltv, g.gateway AS i_gateway
  FROM people p LEFT JOIN summary su USING (email) LEFT JOIN stats st USING (email) LEFT JOIN signup sg USING (email)
  LEFT JOIN acc a USING (email) LEFT JOIN altv al USING (email) LEFT JOIN gw g USING (email)
), r AS (
  SELECT *, coalesce(CASE WHEN regexp_replace(s_country, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '' THEN s_country END, CASE WHEN regexp_replace(region, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '' THEN region END, CASE WHEN regexp_replace(country, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '' THEN country END) AS reg FROM j
)
SELECT email, open_tickets, total_tickets, reopen_events, p50_label, p75_label, reg AS region,
       CASE WHEN regexp_replace(s_city, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '' THEN s_city || ', ' || coalesce(s_region, '') ELSE reg END AS geography,
       coalesce(CASE WHEN regexp_replace(custom_fields.user_revenue, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '' THEN custom_fields.user_revenue END, CAST(ltv_usd AS VARCHAR), CAST(a_ltv AS VARCHAR)) AS ltv_text,
       coalesce(CASE WHEN regexp_replace(custom_fields.subscription_gateway, '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') <> '' THEN custom_fields.subscription_gateway END, i_gateway) AS gateway
FROM r
