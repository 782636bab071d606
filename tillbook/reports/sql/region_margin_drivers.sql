WITH sold AS (
    SELECT *,
           sum(profit) OVER goods / sum(sales) OVER goods AS goods_margin,
           sum(profit) OVER () / sum(sales) OVER () AS company_margin
    FROM order_lines
    WHERE sales > 0 AND profit IS NOT NULL
    WINDOW goods AS (PARTITION BY category, sub_category)
)
SELECT region,
       sum(sales)::DOUBLE AS revenue,
       100 * sum(profit) / revenue AS margin_pct,
       100 * sum(sales * goods_margin) / revenue AS expected_margin_pct,
       expected_margin_pct - 100 * any_value(company_margin) AS mix_effect_pct,
       margin_pct - expected_margin_pct AS rate_effect_pct,
       100 * avg(discount) AS avg_discount_pct
FROM sold
GROUP BY region
