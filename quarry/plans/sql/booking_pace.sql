WITH b AS (
  SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL ORDER BY booking_id, updated_at DESC),
months AS (
  SELECT CAST(unnest(generate_series(
           (SELECT date_trunc('month', min(booked_on)) FROM b), (SELECT max(arrival_date) FROM b), INTERVAL 1 MONTH)) AS DATE) AS snapshot_date),
pace AS (
  SELECT hotel_id, snapshot_date, CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month, count(*) AS bookings,
         sum(stays_in_weekend_nights + stays_in_week_nights) AS room_nights,
         sum(adr * (stays_in_weekend_nights + stays_in_week_nights)) AS revenue
  FROM b JOIN months ON booked_on < snapshot_date AND arrival_date >= snapshot_date
       AND (NOT is_canceled OR status_date >= snapshot_date)
  GROUP BY ALL)
SELECT p.hotel_id, p.snapshot_date, p.arrival_month, p.bookings, p.room_nights, p.revenue,
       o.room_nights AS room_nights_last_year,
       p.room_nights::DOUBLE / nullif(o.room_nights, 0) - 1 AS pace_change
FROM pace p LEFT JOIN pace o ON o.hotel_id = p.hotel_id AND o.snapshot_date = p.snapshot_date - INTERVAL 1 YEAR
     AND o.arrival_month = p.arrival_month - INTERVAL 1 YEAR
