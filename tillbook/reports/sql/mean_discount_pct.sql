round(CAST(100 * avg(discount) AS DECIMAL(38, 11)), 2)::DOUBLE
