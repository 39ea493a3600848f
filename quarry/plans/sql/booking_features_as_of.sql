WITH log AS (SELECT DISTINCT ON (booking_id, updated_at) * FROM hotel_bookings),
months AS (SELECT unnest(generate_series(date_trunc('month', min(timezone('UTC', updated_at))), CAST(max(arrival_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM log),
k AS (
  SELECT CAST(m AS DATE) AS as_of, log.* FROM months JOIN log ON timezone('UTC', updated_at) < m
  QUALIFY row_number() OVER (PARTITION BY m, booking_id ORDER BY updated_at DESC) = 1),
h AS (SELECT as_of, hotel_id, count(*) AS past, count(*) FILTER (WHERE is_canceled) AS canceled FROM k WHERE arrival_date < as_of GROUP BY ALL),
final AS (SELECT booking_id, arg_max(is_canceled, updated_at) AS canceled_later FROM log GROUP BY booking_id)
SELECT k.as_of, k.booking_id, k.hotel_id, CAST(arrival_date - k.as_of AS INTEGER) AS days_to_arrival,
       CAST(stays_in_weekend_nights + stays_in_week_nights AS INTEGER) AS nights, adr, deposit_type, special_requests,
       coalesce(past, 0) AS hotel_past_bookings, canceled / past AS hotel_cancel_rate, canceled_later
FROM k JOIN final USING (booking_id) LEFT JOIN h ON h.as_of = k.as_of AND h.hotel_id = k.hotel_id
WHERE NOT is_canceled AND arrival_date >= k.as_of
