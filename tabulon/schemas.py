"""Declared schemas of the staff and order tables, their CSV lines and their change feeds."""

from pyspark.sql import types as T

PEOPLE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("salary", T.IntegerType()),
    T.StructField("country", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("customer_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_per_unit", T.DecimalType(10, 2)),
    T.StructField("order_date", T.DateType()),
    T.StructField("country", T.StringType()),
])

PEOPLE_COLUMNS = [f.name for f in PEOPLE.fields]
ORDERS_COLUMNS = [f.name for f in ORDERS.fields]
PEOPLE_VALUE_COLUMNS = PEOPLE_COLUMNS[1:]
ORDERS_VALUE_COLUMNS = ORDERS_COLUMNS[1:]

# A staff CSV line: the table without id, every field as text.
PEOPLE_CSV = T.StructType([T.StructField(c, T.StringType()) for c in PEOPLE_VALUE_COLUMNS])
# An order CSV line: the table without id, every field as text.
ORDERS_CSV = T.StructType([T.StructField(c, T.StringType()) for c in ORDERS_VALUE_COLUMNS])

# An order CSV line as it lands in the live feed, with its source and arrival time.
ORDERS_FEED_CSV = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("received_at", T.TimestampType())]
    + list(ORDERS_CSV.fields))
