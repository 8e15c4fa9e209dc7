"""The columns of the raw and silver tables, and the constants of the refinement rules.

Times carry no zone and hold UTC, so no result depends on the session's time zone.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """A schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """A copy of `schema` with more columns at its end."""
    return StructType(schema.fields + build_schema(**columns).fields)


RAW_SCHEMA = build_schema(
    event_time=TimestampNTZType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
)

# Raw events together with the number of the load that delivered them.
ARRIVAL_SCHEMA = extend_schema(RAW_SCHEMA, load_no=IntegerType())

SILVER_SCHEMA = build_schema(
    event_time=TimestampNTZType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    top_category=StringType(),
    sub_category=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
    event_date=DateType(),
    event_hour=IntegerType(),
    day_of_week=IntegerType(),
)

RAW_COLUMNS = tuple(RAW_SCHEMA.names)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)
ID_COLUMNS = ("product_id", "category_id", "user_id")
TEXT_COLUMNS = ("event_type", "category_code", "brand", "user_session")

# The event types that silver accepts, in the order in which a shopper goes through them.
ACTIONS = ("view", "cart", "remove_from_cart", "purchase")

# A session with more valid events than this in one batch is taken for a crawler.
SESSION_CAP = 5000

# What silver stores in place of a null.
SILVER_DEFAULTS = {
    "category_id": 0,
    "category_code": "",
    "top_category": "",
    "sub_category": "",
    "brand": "",
    "price": 0.0,
    "user_id": 0,
    "user_session": "",
}
