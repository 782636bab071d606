WITH nulls AS (SELECT count(*) - count(COLUMNS(*)) FROM ({{ cleaning/drop_exact_duplicates }}))
SELECT * FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
