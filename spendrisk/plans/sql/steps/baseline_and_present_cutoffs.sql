-- The present cohort and the snapshot that monitoring compares it with.
SELECT * FROM (VALUES ('all', NULL), ('baseline', DATE '2024-01-01')) AS t(cohort, as_of)
