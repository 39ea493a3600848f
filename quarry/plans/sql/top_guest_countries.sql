WITH cur AS (SELECT DISTINCT ON (booking_id) * FROM hotel_bookings WHERE booking_id IS NOT NULL
             ORDER BY booking_id, updated_at DESC),
c AS (SELECT hotel_id, country, count(*) AS stays FROM cur WHERE NOT is_canceled GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY stays DESC, country ASC NULLS LAST) AS rk,
             sum(stays) OVER (PARTITION BY hotel_id) AS total FROM c)
SELECT hotel_id, CAST(rk AS INTEGER) AS rank, country, CAST(stays AS BIGINT) AS stays, stays::DOUBLE / total AS share
FROM r WHERE rk <= 5
