WITH i AS (
  SELECT * FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY activity_nr) AS versions,
         ROW_NUMBER() OVER (PARTITION BY activity_nr ORDER BY load_dt DESC NULLS LAST, case_mod_date DESC NULLS LAST,
                            close_case_date DESC NULLS LAST, site_state ASC NULLS FIRST, estab_name ASC NULLS FIRST,
                            site_address ASC NULLS FIRST, site_zip ASC NULLS FIRST,
                             reporting_id ASC NULLS FIRST, site_city ASC NULLS FIRST, owner_type ASC NULLS FIRST, insp_type ASC NULLS FIRST,
                             insp_scope ASC NULLS FIRST, safety_hlth ASC NULLS FIRST, naics_code ASC NULLS FIRST, nr_in_estab ASC NULLS FIRST,
                             open_date ASC NULLS FIRST, source_shard ASC NULLS FIRST) AS rn
  FROM inspection WHERE activity_nr IS NOT NULL
  ) WHERE rn = 1
), v AS (
  SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY activity_nr, citation_id
                               ORDER BY load_dt DESC NULLS LAST, current_penalty DESC NULLS LAST, standard DESC NULLS LAST,
                                        delete_flag DESC NULLS LAST,
                             viol_type DESC NULLS LAST, issuance_date DESC NULLS LAST, abate_date DESC NULLS LAST, initial_penalty DESC NULLS LAST,
                             nr_instances DESC NULLS LAST, nr_exposed DESC NULLS LAST, gravity DESC NULLS LAST, source_shard DESC NULLS LAST) AS rn
  FROM violation WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
  ) WHERE rn = 1 AND COALESCE(delete_flag, '') <> 'X'
), codes AS (
WITH src AS (
  SELECT DISTINCT standard FROM violation
), s1 AS (
  SELECT *, CASE WHEN starts_with(standard, 'OAR ') THEN trim(regexp_extract(standard, '^OAR ([^(]*)', 1)) ELSE standard END AS s FROM src
), parts AS (
  SELECT *, regexp_matches(s, '^(19\d\d)(\d{4})(?: ([A-Z])(.*?)(?: ([A-Za-z]+)(?: ([A-Za-z])(?: (\d+))?)?)?)?$') AS fed,
         regexp_extract(s, '^(19\d\d)(\d{4})(?: ([A-Z])(.*?)(?: ([A-Za-z]+)(?: ([A-Za-z])(?: (\d+))?)?)?)?$', ['p', 'sec', 'let', 'num', 'rom', 'sl', 'sn']) AS g
  FROM s1
), keyed AS (
  SELECT *,
    CASE WHEN s IS NULL THEN NULL
         WHEN fed THEN g.p || '.' || regexp_replace(g.sec, '^0+(.)', '\1') ||
           CASE WHEN lower(g.let) <> '' THEN '(' || lower(g.let) || ')' ELSE '' END ||
           CASE WHEN trim(regexp_replace(g.num, '^0+(.)', '\1')) <> '' THEN '(' || trim(regexp_replace(g.num, '^0+(.)', '\1')) || ')' ELSE '' END ||
           CASE WHEN lower(g.rom) <> '' THEN '(' || lower(g.rom) || ')' ELSE '' END ||
           CASE WHEN g.sl <> '' THEN '(' || g.sl || ')' ELSE '' END ||
           CASE WHEN regexp_replace(g.sn, '^0+(.)', '\1') <> '' THEN '(' || regexp_replace(g.sn, '^0+(.)', '\1') || ')' ELSE '' END
         WHEN regexp_matches(s, '^19[0-9]{6}( |$)') THEN replace(s, ' ', '')
         ELSE s END AS standard_paragraph
  FROM parts
)
SELECT standard, standard_paragraph FROM keyed
), employers AS (
  SELECT *, trim(regexp_replace(lower(estab_name), '\s+', ' ', 'g')) AS estab_key, upper(trim(site_state)) AS state FROM i
  WHERE estab_name IS NOT NULL AND site_state IS NOT NULL
), hurt AS (
  SELECT rel_insp_nr AS activity_nr, COUNT(*) AS injured, COUNT(*) FILTER (WHERE degree_of_inj = 1) AS fatal FROM accident_injury GROUP BY rel_insp_nr
), cases AS (
  SELECT estab_key, state, COUNT(*) AS inspections, MIN(open_date) AS first_open, MAX(open_date) AS last_open,
         CAST(COALESCE(SUM(injured), 0) AS BIGINT) AS injured, CAST(COALESCE(SUM(fatal), 0) AS BIGINT) AS fatal
  FROM employers LEFT JOIN hurt USING (activity_nr) GROUP BY estab_key, state
), cited AS (
  SELECT e.estab_key, e.state, v.viol_type, v.current_penalty, codes.standard_paragraph AS rule
  FROM employers e JOIN v USING (activity_nr) LEFT JOIN codes ON codes.standard = v.standard
), totals AS (
  SELECT estab_key, state, COUNT(*) AS citations, COUNT(*) FILTER (WHERE viol_type = 'S') AS serious, COUNT(*) FILTER (WHERE viol_type = 'W') AS willful,
         COUNT(*) FILTER (WHERE viol_type = 'R') AS "repeat", COALESCE(SUM(current_penalty), 0) AS current_total
  FROM cited GROUP BY estab_key, state
), top AS (
  SELECT estab_key, state, rule, ROW_NUMBER() OVER (PARTITION BY estab_key, state ORDER BY COUNT(*) DESC, rule) AS rn
  FROM cited WHERE rule IS NOT NULL GROUP BY estab_key, state, rule
)
SELECT c.estab_key, c.state, inspections, first_open, last_open, COALESCE(citations, 0) AS citations, COALESCE(serious, 0) AS serious,
       COALESCE(willful, 0) AS willful, COALESCE("repeat", 0) AS "repeat", COALESCE(current_total, 0) AS current_total, injured, fatal, top.rule AS top_rule
FROM cases c LEFT JOIN totals t ON t.estab_key = c.estab_key AND t.state = c.state
LEFT JOIN top ON top.estab_key = c.estab_key AND top.state = c.state AND top.rn = 1
