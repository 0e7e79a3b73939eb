SELECT order_day, moment AS peak_start, peak_units, peak_lines
FROM (
  SELECT order_day, moment, (sum(quantity) OVER span)::BIGINT AS peak_units, count(*) OVER span AS peak_lines
  FROM sold WHERE moment IS NOT NULL
  WINDOW span AS (ORDER BY moment RANGE BETWEEN CURRENT ROW AND INTERVAL 899 SECONDS FOLLOWING)
)
QUALIFY row_number() OVER (PARTITION BY order_day ORDER BY peak_units DESC, moment) = 1
