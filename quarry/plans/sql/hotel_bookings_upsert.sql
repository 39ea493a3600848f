SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL
ORDER BY booking_id, updated_at DESC
