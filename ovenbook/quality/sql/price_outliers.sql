WITH medians AS (
  SELECT pizza_name, list(cents ORDER BY cents)[(count(*) + 1) // 2] AS usual
  FROM sold WHERE cents > 0 GROUP BY pizza_name HAVING count(*) >= 5
)
SELECT order_id, order_date, order_time, pizza_name, quantity, price, usual / 100 AS usual_price,
  CASE WHEN cents > usual THEN 'high' ELSE 'low' END AS direction
FROM sold JOIN medians USING (pizza_name)
WHERE cents > 5 * usual OR 5 * cents < usual
