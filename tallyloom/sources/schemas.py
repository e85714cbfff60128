"""Declared schemas of the analysed tables, in their source spelling.

Reading with a declared schema avoids an inference pass and fails fast when a
file's types drift. Column names keep the source's case; ``tables.read_table``
lower-cases them on load.
"""

from pyspark.sql import types as T

S, L, I, D, DT, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FLIGHTS = _schema(
    ("YEAR", I), ("MONTH", I), ("DAY", I), ("DAY_OF_WEEK", I), ("AIRLINE", S),
    ("FLIGHT_NUMBER", I), ("TAIL_NUMBER", S), ("ORIGIN_AIRPORT", S), ("DESTINATION_AIRPORT", S),
    ("SCHEDULED_DEPARTURE", I), ("DEPARTURE_DELAY", D), ("ARRIVAL_DELAY", D), ("DISTANCE", I),
    ("CANCELLED", I), ("CANCELLATION_REASON", S),
)
AIRPORTS = _schema(
    ("IATA_CODE", S), ("AIRPORT", S), ("CITY", S), ("STATE", S), ("COUNTRY", S),
    ("LATITUDE", D), ("LONGITUDE", D),
)
AIRLINES = _schema(("IATA_CODE", S), ("AIRLINE", S))

TOY_SALES = _schema(("Sale_ID", L), ("Date", DT), ("Store_ID", L), ("Product_ID", L), ("Units", L))
PRODUCTS = _schema(
    ("Product_ID", L), ("Product_Name", S), ("Product_Category", S), ("Product_Cost", S),
    ("Product_Price", S),
)
STORES = _schema(
    ("Store_ID", L), ("Store_Name", S), ("Store_City", S), ("Store_Location", S),
    ("Store_Open_Date", DT),
)

ORDER_LINES = _schema(
    ("order_details_id", L), ("order_id", L), ("order_date", S), ("order_time", S), ("item_id", L)
)
MENU_ITEMS = _schema(("menu_item_id", L), ("item_name", S), ("category", S), ("price", D))

WEB_ORDERS = _schema(("order_id", L), ("order_date", DT), ("fulfillment", S), ("line_items", S))
PROMOTIONS = _schema(("promo_id", S), ("promo_name", S), ("start_date", DT), ("end_date", DT))

LISTINGS = _schema(
    ("listing_id", L), ("name", S), ("host_id", L), ("host_since", DT), ("host_location", S),
    ("host_response_time", S), ("host_response_rate", D), ("host_acceptance_rate", D),
    ("host_is_superhost", S), ("host_total_listings_count", L), ("host_has_profile_pic", S),
    ("host_identity_verified", S), ("neighbourhood", S), ("district", S), ("city", S),
    ("latitude", D), ("longitude", D), ("property_type", S), ("room_type", S),
    ("accommodates", I), ("bedrooms", I), ("amenities", S), ("price", D),
    ("minimum_nights", I), ("maximum_nights", I), ("review_scores_rating", D),
    ("review_scores_accuracy", I), ("review_scores_cleanliness", I), ("review_scores_checkin", I),
    ("review_scores_communication", I), ("review_scores_location", I), ("review_scores_value", I),
    ("instant_bookable", S),
)

QUOTES = _schema(("symbol", S), ("date", DT), ("close", D))

ORG_CHART = _schema(("employee_id", L), ("employee_name", S), ("manager_id", L))

EVENTS = _schema(
    ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D), ("props", S)
)
CUSTOMER = _schema(
    ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S)
)
ORDERS = _schema(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
    ("o_orderdate", TS), ("o_orderpriority", S),
)
EMBEDDINGS = _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I))

SCHEMAS: dict[str, T.StructType] = {
    "flights": FLIGHTS,
    "airports": AIRPORTS,
    "airlines": AIRLINES,
    "toy_sales": TOY_SALES,
    "products": PRODUCTS,
    "stores": STORES,
    "order_lines": ORDER_LINES,
    "menu_items": MENU_ITEMS,
    "web_orders": WEB_ORDERS,
    "promotions": PROMOTIONS,
    "listings": LISTINGS,
    "quotes": QUOTES,
    "org_chart": ORG_CHART,
    "events": EVENTS,
    "customer": CUSTOMER,
    "orders": ORDERS,
    "embeddings": EMBEDDINGS,
}
