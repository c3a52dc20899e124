-- The valid lookup entries by integer code; of several spellings the smallest wins.
SELECT trim(code)::INTEGER AS mcc, first(description ORDER BY code) AS mcc_description
FROM mcc_codes
WHERE regexp_full_match(code, ' *[0-9]{1,9} *')
GROUP BY 1
