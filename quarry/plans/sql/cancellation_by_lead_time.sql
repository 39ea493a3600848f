WITH cur AS (SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL
             ORDER BY booking_id, updated_at DESC)
SELECT hotel_id,
       CASE WHEN lead_time < 7 THEN '0-6' WHEN lead_time < 30 THEN '7-29' WHEN lead_time < 90 THEN '30-89' ELSE '90+' END AS lead_band,
       CAST(count(*) AS BIGINT) AS bookings, CAST(count(*) FILTER (WHERE is_canceled) AS BIGINT) AS canceled,
       (count(*) FILTER (WHERE is_canceled))::DOUBLE / count(*) AS cancel_rate
FROM cur WHERE lead_time IS NOT NULL GROUP BY 1, 2
