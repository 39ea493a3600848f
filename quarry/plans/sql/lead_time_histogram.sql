WITH cur AS (SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL
             ORDER BY booking_id, updated_at DESC),
c AS (SELECT is_canceled, CAST(floor(lead_time / 30.0) * 30 AS INTEGER) AS bin_start, count(*) AS bookings
      FROM cur WHERE lead_time IS NOT NULL GROUP BY 1, 2)
SELECT is_canceled, bin_start, CAST(bookings AS BIGINT) AS bookings,
       bookings::DOUBLE / sum(bookings) OVER (PARTITION BY is_canceled) AS share
FROM c
