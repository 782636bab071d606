SELECT * REPLACE (strftime(order_date, '%m/%d/%Y') AS order_date,
                  strftime(ship_date, '%m/%d/%Y') AS ship_date)
FROM (SELECT {{ cleaning/amounts_as_doubles }} FROM ({{ plans/lines_through_csv }}))
