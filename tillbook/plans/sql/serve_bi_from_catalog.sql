WITH selected AS (FROM order_lines WHERE year(order_date) IN (2021, 2022))
SELECT * EXCLUDE (year_choice)
FROM (WITH order_lines AS (FROM selected) FROM ({{ reports/bi_overview_report }}))
WHERE year_choice = 'All'
