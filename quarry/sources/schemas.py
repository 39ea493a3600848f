"""Declared schemas of the raw tables.

Jobs read with these schemas rather than inferring them, so a file whose
column types drift fails at read time instead of producing wrong numbers.
"""

from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_TS, _D = T.TimestampType(), T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


APP_USERS = _schema(("user_id", _L), ("signup_at", _TS), ("gender", _S), ("age", _I),
                    ("country", _S), ("city", _S), ("os", _S), ("source", _S),
                    ("exp_group", _I))

POSTS = _schema(("post_id", _L), ("author_id", _L), ("created_at", _TS), ("topic", _S),
                ("text", _S))

FEED_ACTIONS = _schema(("user_id", _L), ("post_id", _L), ("action", _S), ("ts", _TS),
                       ("received_at", _TS), ("os", _S), ("app_version", _S))

MESSAGES = _schema(("msg_id", _L), ("user_id", _L), ("receiver_id", _L), ("ts", _TS),
                   ("received_at", _TS), ("os", _S), ("chars", _I))

HOTELS = _schema(("hotel_id", _L), ("hotel_name", _S), ("hotel_type", _S), ("city", _S),
                 ("rooms", _I), ("opened_on", _D))

HOTEL_BOOKINGS = _schema(
    ("booking_id", _L), ("updated_at", _TS), ("hotel_id", _L), ("is_canceled", _B),
    ("lead_time", _I), ("booked_on", _D), ("arrival_date", _D),
    ("stays_in_weekend_nights", _I), ("stays_in_week_nights", _I), ("adults", _I),
    ("children", _I), ("babies", _I), ("meal", _S), ("country", _S),
    ("market_segment", _S), ("distribution_channel", _S), ("is_repeated_guest", _B),
    ("previous_cancellations", _I), ("reserved_room_type", _S),
    ("assigned_room_type", _S), ("deposit_type", _S), ("agent", _L),
    ("customer_type", _S), ("adr", T.DecimalType(10, 2)), ("special_requests", _I),
    ("reservation_status", _S), ("status_date", _D))

SHOPPERS = _schema(("customer_id", _L), ("registered_at", _TS), ("country", _S),
                   ("loyalty_tier", _S), ("birth_year", _I), ("device", _S))

PURCHASE_LINES = _schema(
    ("order_id", _L), ("line_no", _I), ("customer_id", _L), ("ordered_at", _TS),
    ("status", _S), ("product_id", _L), ("brand", _S), ("quantity", _I),
    ("unit_price", T.DecimalType(12, 2)), ("discount", T.DecimalType(4, 2)),
    ("promised_on", _D), ("delivered_at", _TS))

EXPOSURES = _schema(("user_id", _L), ("exposed_at", _TS), ("grp", _S),
                    ("landing_page", _S), ("device", _S))

SITE_EVENTS = _schema(
    ("event_id", _L), ("user_id", _L), ("ts", _TS), ("received_at", _TS),
    ("event_type", _S), ("page", _S), ("amount", T.DecimalType(12, 2)),
    ("user_agent", _S), ("props", _S))

SCHEMAS = {
    "app_users": APP_USERS,
    "posts": POSTS,
    "feed_actions": FEED_ACTIONS,
    "messages": MESSAGES,
    "hotels": HOTELS,
    "hotel_bookings": HOTEL_BOOKINGS,
    "shoppers": SHOPPERS,
    "purchase_lines": PURCHASE_LINES,
    "exposures": EXPOSURES,
    "site_events": SITE_EVENTS,
}
