WITH addressed AS (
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
SELECT *,
       NULLIF(concat_ws(',', NULLIF(site_address, ''), NULLIF(site_city, ''), NULLIF(site_state, ''), NULLIF(zip5, '')), '') AS address
FROM z5
), first_row AS (
  SELECT * FROM (
    SELECT activity_nr, address, zip5, site_state,
           ROW_NUMBER() OVER (PARTITION BY activity_nr ORDER BY load_dt ASC, address ASC NULLS LAST, zip5 ASC NULLS LAST, site_state ASC NULLS LAST) AS rn
    FROM addressed WHERE activity_nr IS NOT NULL
  ) WHERE rn = 1
), gaz AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY gaz_id) AS rn
    FROM (SELECT *, regexp_replace(trim(regexp_replace(lower(address), '\s+', ' ', 'g')), ' ?, ?', ',', 'g') AS k FROM gazetteer)
  ) WHERE rn = 1
), geocoded AS (
  SELECT f.activity_nr, f.address, g.latitude, g.longitude, g.geometry, g.confidence, f.zip5, f.site_state
  FROM first_row f
  LEFT JOIN gaz g ON g.k = regexp_replace(trim(regexp_replace(lower(f.address), '\s+', ' ', 'g')), ' ?, ?', ',', 'g')
)
SELECT upper(trim(site_state)) AS state, COUNT(*) AS inspections, COUNT(latitude) AS matched,
       COUNT(*) FILTER (WHERE address IS NULL) AS no_address,
       COUNT(*) FILTER (WHERE zip5 IS NULL AND address IS NOT NULL) AS bad_zip,
       COUNT(*) FILTER (WHERE latitude IS NOT NULL AND confidence = 'Low') AS low_confidence
FROM geocoded
GROUP BY upper(trim(site_state))
