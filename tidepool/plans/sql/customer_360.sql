SELECT c.customer_id,
       lower(regexp_replace(c.email, '^\\s+|\\s+$', '')) AS email,
       upper(regexp_replace(c.country, '^\\s+|\\s+$', '')) AS country,
       c.city, c.first_name, c.last_name,
       coalesce(p.completed_orders, 0) AS completed_orders,
       coalesce(p.revenue, CAST(0 AS DECIMAL(18,2))) AS revenue,
       p.last_order_at,
       coalesce(e.touches, 0) AS touches,
       coalesce(s.sessions, 0) AS sessions,
       e.last_touch_at,
       k.customer_id IS NOT NULL AS crm_linked
FROM shop_customers c
LEFT JOIN purchase_summary p ON p.customer_id = c.customer_id
LEFT JOIN engagement e ON e.customer_id = c.customer_id
LEFT JOIN customer_sessions s ON s.customer_id = c.customer_id
LEFT JOIN crm_customers k ON k.customer_id = c.customer_id
