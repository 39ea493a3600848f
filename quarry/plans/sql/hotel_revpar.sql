WITH cur AS (SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL
             ORDER BY booking_id, updated_at DESC),
s AS (SELECT hotel_id, arrival_date, adr, stays_in_weekend_nights + stays_in_week_nights AS n FROM cur
      WHERE NOT is_canceled AND stays_in_weekend_nights + stays_in_week_nights > 0),
nights AS (SELECT hotel_id, adr, CAST(unnest(generate_series(arrival_date, arrival_date + (n - 1), INTERVAL 1 DAY)) AS DATE) AS night FROM s),
m AS (SELECT hotel_id, CAST(date_trunc('month', night) AS DATE) AS month, count(*) AS room_nights,
             CAST(sum(adr) AS DECIMAL(38, 2)) AS room_revenue FROM nights GROUP BY 1, 2),
h AS (SELECT DISTINCT ON (hotel_id) hotel_id, rooms FROM hotels)
SELECT m.hotel_id, m.month, CAST(m.room_nights AS BIGINT) AS room_nights, m.room_revenue,
       CAST(h.rooms * day(last_day(m.month)) AS BIGINT) AS rooms_available,
       m.room_nights::DOUBLE / nullif(h.rooms * day(last_day(m.month)), 0) AS occupancy,
       m.room_revenue::DOUBLE / m.room_nights AS adr,
       m.room_revenue::DOUBLE / nullif(h.rooms * day(last_day(m.month)), 0) AS revpar
FROM m LEFT JOIN h USING (hotel_id)
