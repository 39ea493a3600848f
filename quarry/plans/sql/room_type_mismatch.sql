WITH cur AS (SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL
             ORDER BY booking_id, updated_at DESC)
SELECT hotel_id, reserved_room_type, CAST(count(*) AS BIGINT) AS stays,
       CAST(count(*) FILTER (WHERE assigned_room_type IS DISTINCT FROM reserved_room_type) AS BIGINT) AS reassigned,
       (count(*) FILTER (WHERE assigned_room_type IS DISTINCT FROM reserved_room_type))::DOUBLE / count(*) AS share
FROM cur WHERE NOT is_canceled GROUP BY 1, 2
