-- The rows of `raw` after all cleaning rules.
SELECT {{ cleaning/without_values }}
FROM (
    SELECT * REPLACE ({{ cleaning/typed_numbers }}, {{ cleaning/tidy_postal_code }} AS postal_code)
    FROM ({{ cleaning/distinct_rows }})
    WHERE {{ cleaning/is_complete }}
)
