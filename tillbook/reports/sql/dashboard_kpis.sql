SELECT *,
       if(total_revenue <> 0, format('${:,.2f}', total_revenue), '$0') AS total_revenue_label,
       if(total_profit <> 0, format('${:,.2f}', total_profit), '$0') AS total_profit_label,
       if(profit_margin_pct <> 0, format('{:.2f}%', profit_margin_pct), '0%')
           AS profit_margin_pct_label,
       if(avg_ship_days <> 0, format('{:.1f}', avg_ship_days), '0') AS avg_ship_days_label
FROM (
    SELECT sum(sales)::DOUBLE AS total_revenue,
           sum(profit)::DOUBLE AS total_profit,
           {{ reports/margin_pct }} AS profit_margin_pct,
           {{ reports/mean_ship_days }} AS avg_ship_days
    FROM order_lines
)
