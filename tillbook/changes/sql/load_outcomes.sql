-- The audit table, without the time at which each load ran.
WITH offered AS (
    FROM ({{ changes/all_versions }})
    QUALIFY row_number() OVER (PARTITION BY row_id, load_date {{ changes/newest_first }}) = 1
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY row_id {{ changes/newest_first }}) AS age FROM offered
), judged AS (
    SELECT load_date,
           CASE WHEN row_number() OVER by_load = 1 THEN 'inserted'
                WHEN age = min(age) OVER by_load THEN 'replaced'
                ELSE 'stale' END AS outcome
    FROM aged
    WINDOW by_load AS (PARTITION BY row_id ORDER BY load_date NULLS FIRST)
), outcomes AS (
    SELECT load_date,
           count(*) FILTER (outcome = 'inserted') AS lines_inserted,
           count(*) FILTER (outcome = 'replaced') AS lines_replaced,
           count(*) FILTER (outcome = 'stale') AS lines_stale,
           sum(lines_inserted) OVER (ORDER BY load_date NULLS FIRST)::BIGINT AS table_rows
    FROM judged
    GROUP BY load_date
), received AS (
    SELECT load_date, count(*) AS rows_received,
           count(*) - count(DISTINCT update_id) AS rows_repeated
    FROM line_updates
    GROUP BY ALL
)
SELECT * FROM received JOIN outcomes USING (load_date)
