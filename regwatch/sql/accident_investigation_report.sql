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
), texts AS (
SELECT summary_nr,
       regexp_replace(COALESCE(string_agg(abstract_text, '' ORDER BY line_nr ASC NULLS LAST, abstract_text ASC), ''),
                      '[\r\n]', '', 'g') AS abstract,
       COUNT(*) AS lines
FROM accident_abstract
WHERE summary_nr IS NOT NULL
GROUP BY summary_nr
), victims AS (
  SELECT summary_nr, COUNT(*) AS injured, COUNT(*) FILTER (WHERE degree_of_inj = 1) AS killed, COUNT(DISTINCT rel_insp_nr) AS inspections,
         MIN(rel_insp_nr) AS activity_nr FROM accident_injury GROUP BY summary_nr
), related AS (
  SELECT DISTINCT summary_nr, rel_insp_nr AS activity_nr FROM accident_injury WHERE rel_insp_nr IS NOT NULL
), found AS (
  SELECT summary_nr, COUNT(*) AS citations, COALESCE(SUM(current_penalty), 0) AS penalty,
         list_sort(list(DISTINCT standard_paragraph) FILTER (WHERE standard_paragraph IS NOT NULL)) AS rules
  FROM related JOIN v USING (activity_nr) LEFT JOIN codes ON codes.standard = v.standard GROUP BY summary_nr
)
SELECT a.summary_nr, a.event_date, COALESCE(a.fatality = 'X', false) AS fatal, texts.abstract, COALESCE(injured, 0) AS injured,
       COALESCE(killed, 0) AS killed, COALESCE(inspections, 0) AS inspections, upper(trim(i.site_state)) AS state,
       COALESCE(citations, 0) AS citations, COALESCE(penalty, 0) AS penalty, COALESCE(rules, []) AS rules
FROM accident a LEFT JOIN texts USING (summary_nr) LEFT JOIN victims USING (summary_nr) LEFT JOIN i ON i.activity_nr = victims.activity_nr
LEFT JOIN found USING (summary_nr)
