WITH cur AS (SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL
             ORDER BY booking_id, updated_at DESC),
s AS (SELECT hotel_id, arrival_date, stays_in_weekend_nights + stays_in_week_nights AS n FROM cur
      WHERE NOT is_canceled AND stays_in_weekend_nights + stays_in_week_nights > 0),
nights AS (SELECT hotel_id, CAST(unnest(generate_series(arrival_date, arrival_date + (n - 1), INTERVAL 1 DAY)) AS DATE) AS night FROM s),
c AS (SELECT hotel_id, night, count(*) AS rooms_taken FROM nights GROUP BY 1, 2),
h AS (SELECT DISTINCT ON (hotel_id) hotel_id, rooms FROM hotels)
SELECT c.hotel_id, c.night, CAST(c.rooms_taken AS BIGINT) AS rooms_taken, h.rooms,
       c.rooms_taken::DOUBLE / nullif(h.rooms, 0) AS occupancy
FROM c LEFT JOIN h USING (hotel_id)
