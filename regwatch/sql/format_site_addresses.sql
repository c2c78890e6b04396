WITH z AS (
  SELECT *, trim(site_zip) AS tz FROM inspection
), z5 AS (
  SELECT *,
    CASE WHEN regexp_matches(tz, '^[0-9]+(\.[0-9]+)?$')
         THEN lpad(regexp_replace(regexp_extract(tz, '^([0-9]+)', 1), '^0+(.)', '\1'),
                   CAST(greatest(5, length(regexp_replace(regexp_extract(tz, '^([0-9]+)', 1), '^0+(.)', '\1'))) AS INTEGER), '0')
    END AS zip5
  FROM z
)
SELECT activity_nr, zip5,
       NULLIF(concat_ws(',', NULLIF(site_address, ''), NULLIF(site_city, ''), NULLIF(site_state, ''), NULLIF(zip5, '')), '') AS address
FROM z5
