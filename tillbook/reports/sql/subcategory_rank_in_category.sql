WITH ranked AS (
    SELECT year(order_date)::INTEGER AS order_year, category, sub_category,
           sum(sales) AS sold,
           sum(profit) AS earned,
           rank() OVER (PARTITION BY order_year, category ORDER BY earned DESC NULLS LAST)::INTEGER
               AS profit_rank,
           sum(sold) OVER (PARTITION BY order_year, category) AS whole
    FROM order_lines
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT this.order_year, this.category, this.sub_category,
       this.sold::DOUBLE AS revenue,
       this.earned::DOUBLE AS profit,
       this.profit_rank,
       earlier.profit_rank AS previous_rank,
       round(CAST(100 * this.sold / nullif(this.whole, 0) AS DECIMAL(38, 11)), 2)::DOUBLE
           AS revenue_share_pct
FROM ranked AS this
LEFT JOIN ranked AS earlier
       ON earlier.order_year = this.order_year - 1
      AND earlier.category IS NOT DISTINCT FROM this.category
      AND earlier.sub_category IS NOT DISTINCT FROM this.sub_category
