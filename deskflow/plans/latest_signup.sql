-- Newest signup per stored email (exact match), with its country, region and city.
SELECT email, country, region, city, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at DESC, country DESC NULLS LAST, region DESC NULLS LAST, city DESC NULLS LAST) AS r
  FROM signups) WHERE r = 1
