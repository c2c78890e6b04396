WITH src AS (
  SELECT DISTINCT standard FROM violation
), s1 AS (
  SELECT *, CASE WHEN starts_with(standard, 'OAR ') THEN regexp_extract(standard, '^OAR ([^(]*)', 1) ELSE standard END AS s FROM src
), parts AS (
  SELECT *, regexp_matches(s, '^(19\d\d)(\d{4})(?: ([A-Z])(.*?)(?: ([A-Za-z]+)(?: ([A-Za-z])(?: (\d+))?)?)?)?$') AS fed,
         regexp_extract(s, '^(19\d\d)(\d{4})(?: ([A-Z])(.*?)(?: ([A-Za-z]+)(?: ([A-Za-z])(?: (\d+))?)?)?)?$', ['p', 'sec', 'let', 'num', 'rom', 'sl', 'sn']) AS g
  FROM s1
), keyed AS (
  SELECT *,
    CASE WHEN s IS NULL THEN NULL
         WHEN fed THEN g.p || '.' || trim(regexp_replace(g.sec, '^0+|0+$', '', 'g')) ||
           CASE WHEN g.let <> '' THEN '(' || trim(lower(g.let)) || ')' ELSE '' END ||
           CASE WHEN g.num <> '' THEN '(' || trim(regexp_replace(g.num, '^0+|0+$', '', 'g')) || ')' ELSE '' END ||
           CASE WHEN g.rom <> '' THEN '(' || trim(lower(g.rom)) || ')' ELSE '' END ||
           CASE WHEN g.sl <> '' THEN '(' || trim(g.sl) || ')' ELSE '' END ||
           CASE WHEN g.sn <> '' THEN '(' || trim(regexp_replace(g.sn, '^0+|0+$', '', 'g')) || ')' ELSE '' END
         WHEN regexp_matches(s, '^19[0-9]{6}( |$)') THEN replace(s, ' ', '')
         ELSE s END AS standard_paragraph
  FROM parts
)
SELECT standard, standard_paragraph FROM keyed
