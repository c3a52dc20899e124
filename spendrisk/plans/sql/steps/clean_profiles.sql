-- Every profile with numeric money and finite coordinates; anything else is null.
SELECT id AS client_id, current_age,
    money[1] AS yearly_income, money[2] AS total_debt, money[3] AS per_capita_income,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude
FROM (
    SELECT *,
        [regexp_replace(replace(written, '$', ''), '^ +| +$', '', 'g')
            FOR written IN [yearly_income, total_debt, per_capita_income]] AS numbers,
        [CASE WHEN regexp_full_match(n, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')
            AND isfinite(try_cast(n AS DOUBLE)) THEN try_cast(n AS DOUBLE) END
            FOR n IN numbers] AS money
    FROM user_profiles
)
