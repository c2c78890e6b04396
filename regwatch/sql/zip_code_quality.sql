SELECT form, COUNT(*) AS rows FROM (
  SELECT CASE WHEN site_zip IS NULL OR trim(site_zip) = '' THEN 'null'
              WHEN regexp_matches(trim(site_zip), '^[0-9]{5}$') THEN 'five'
              WHEN regexp_matches(trim(site_zip), '^[0-9]{1,4}$') THEN 'short'
              WHEN regexp_matches(trim(site_zip), '^[0-9]+\.[0-9]+$') THEN 'decimal'
              WHEN regexp_matches(trim(site_zip), '^[0-9]{5}-[0-9]{4}$') THEN 'plus4'
              ELSE 'other' END AS form
  FROM inspection
) GROUP BY form
