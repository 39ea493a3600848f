WITH cur AS (SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL
             ORDER BY booking_id, updated_at DESC)
SELECT hotel_id, CAST(year(arrival_date) AS INTEGER) AS arrival_year,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 1) AS BIGINT) AS m01,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 2) AS BIGINT) AS m02,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 3) AS BIGINT) AS m03,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 4) AS BIGINT) AS m04,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 5) AS BIGINT) AS m05,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 6) AS BIGINT) AS m06,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 7) AS BIGINT) AS m07,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 8) AS BIGINT) AS m08,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 9) AS BIGINT) AS m09,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 10) AS BIGINT) AS m10,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 11) AS BIGINT) AS m11,
  CAST(count(*) FILTER (WHERE month(arrival_date) = 12) AS BIGINT) AS m12,
  CAST(count(*) AS BIGINT) AS total
FROM cur WHERE NOT is_canceled GROUP BY 1, 2
