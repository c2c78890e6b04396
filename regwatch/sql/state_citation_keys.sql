SELECT DISTINCT standard, trim(regexp_extract(standard, '^OAR ([^(]*)', 1)) AS state_key
FROM violation
WHERE starts_with(standard, 'OAR ')
