WITH located AS (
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
SELECT activity_nr, address, latitude, longitude, geometry, confidence FROM geocoded
), penalties AS (
WITH v AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY activity_nr, citation_id
                                 ORDER BY load_dt DESC NULLS LAST, current_penalty DESC NULLS LAST, standard DESC NULLS LAST,
                                          delete_flag DESC NULLS LAST,
                             viol_type DESC NULLS LAST, issuance_date DESC NULLS LAST, abate_date DESC NULLS LAST, initial_penalty DESC NULLS LAST,
                             nr_instances DESC NULLS LAST, nr_exposed DESC NULLS LAST, gravity DESC NULLS LAST, source_shard DESC NULLS LAST) AS rn
    FROM violation WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
  ) WHERE rn = 1 AND COALESCE(delete_flag, '') <> 'X'
)
SELECT activity_nr, COUNT(*) AS citations,
       COUNT(*) FILTER (WHERE viol_type = 'S') AS serious,
       COUNT(*) FILTER (WHERE viol_type = 'W') AS willful,
       COUNT(*) FILTER (WHERE viol_type = 'R') AS "repeat",
       COALESCE(SUM(initial_penalty), 0) AS initial_total,
       COALESCE(SUM(current_penalty), 0) AS current_total
FROM v GROUP BY activity_nr
), deaths AS (
  SELECT rel_insp_nr AS activity_nr, COUNT(*) AS fatal FROM accident_injury WHERE degree_of_inj = 1 GROUP BY rel_insp_nr
), cells AS (
  SELECT CAST(floor(latitude * 8) AS INTEGER) AS cell_lat, CAST(floor(longitude * 8) AS INTEGER) AS cell_lon, COUNT(*) AS inspections,
         CAST(COALESCE(SUM(citations), 0) AS BIGINT) AS citations, COALESCE(SUM(current_total), 0) AS current_total,
         CAST(COALESCE(SUM(fatal), 0) AS BIGINT) AS fatal
  FROM located LEFT JOIN penalties USING (activity_nr) LEFT JOIN deaths USING (activity_nr) WHERE latitude IS NOT NULL GROUP BY ALL
)
SELECT c.*, (SELECT CAST(SUM(n.citations) AS BIGINT) FROM cells n
             WHERE abs(n.cell_lat - c.cell_lat) <= 1 AND abs(n.cell_lon - c.cell_lon) <= 1) AS nearby_citations
FROM cells c
