SELECT u.customer_name, u.customer_email, m.report_period, m.customer_expenses, m.platform_money,
       m.count_order, m.avg_price_order, m.median_time_order_completed, m.count_order_created,
       m.count_order_in_progress, m.count_order_delivery, m.count_order_done, m.count_order_not_done
FROM metrics m JOIN customers u USING (customer_id)
