WITH cur AS (SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL
             ORDER BY booking_id, updated_at DESC),
b AS (SELECT *, stays_in_weekend_nights + stays_in_week_nights AS n FROM cur)
SELECT hotel_id, CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month,
       CAST(count(*) AS BIGINT) AS bookings, CAST(count(*) FILTER (WHERE is_canceled) AS BIGINT) AS canceled,
       (count(*) FILTER (WHERE is_canceled))::DOUBLE / count(*) AS cancel_rate,
       CAST(count(*) FILTER (WHERE NOT is_canceled) AS BIGINT) AS stays,
       avg(n::DOUBLE) FILTER (WHERE NOT is_canceled) AS mean_nights,
       CAST(coalesce(sum(adr * n) FILTER (WHERE NOT is_canceled), 0) AS DECIMAL(38, 2)) AS revenue,
       (sum(adr * n) FILTER (WHERE NOT is_canceled))::DOUBLE / nullif(sum(n) FILTER (WHERE NOT is_canceled), 0) AS adr_per_night
FROM b GROUP BY 1, 2
