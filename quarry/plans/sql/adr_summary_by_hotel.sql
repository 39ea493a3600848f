WITH cur AS (SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL
             ORDER BY booking_id, updated_at DESC),
h AS (SELECT DISTINCT ON (hotel_id) hotel_id, hotel_type FROM hotels),
v AS (SELECT h.hotel_type, cur.hotel_id, adr::DOUBLE AS x FROM cur LEFT JOIN h USING (hotel_id)
      WHERE NOT is_canceled AND stays_in_weekend_nights + stays_in_week_nights > 0)
SELECT hotel_type, hotel_id, CAST(grouping(hotel_type, hotel_id) AS INTEGER) AS grouping_id,
       CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
FROM v GROUP BY ROLLUP (hotel_type, hotel_id)
