-- Each combination of dates that an order has.
SELECT order_date, due_date, ship_date FROM erp_order_header GROUP BY ALL
