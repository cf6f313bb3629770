SELECT customer_id,
       count(CASE WHEN status = 'completed' THEN 1 END) AS completed_orders,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_amount END), 0) AS DECIMAL(18,2)) AS revenue,
       max(CASE WHEN status = 'completed' THEN ordered_at END) AS last_order_at
FROM current_purchases
WHERE customer_id IS NOT NULL
GROUP BY customer_id
