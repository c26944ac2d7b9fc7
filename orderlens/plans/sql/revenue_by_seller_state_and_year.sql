-- Delivered revenue and item rows per seller state and purchase year,
-- over the star schema views.
SELECT s.state AS seller_state,
       year(o.purchase_date) AS year,
       count(*) AS item_rows,
       sum(i.price) AS revenue
FROM fact_order_items i
JOIN fact_orders o ON o.order_id = i.order_id
JOIN dim_sellers s ON s.seller_id = i.seller_id
WHERE o.is_delivered AND o.purchase_date IS NOT NULL
GROUP BY s.state, year(o.purchase_date)
ORDER BY revenue DESC, seller_state, year
