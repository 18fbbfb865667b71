"""Schema definitions for events, messages and exports."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw string fields of a click: the full source set, then the scorer and detector subsets.
CLICK_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)
EVENT_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "user_id",
    "user_session",
    "price",
)
DETECTOR_FIELDS = tuple(field for field in EVENT_FIELDS if field != "category_code")

CART_KEY = ("window_start", "user_id", "user_session")
CART_MEASURES = ("cart_count", "view_count", "total_cart_value", "propensity_score")

CLICK = layout(**dict.fromkeys(CLICK_FIELDS, StringType()))

LINE = layout(file_name=StringType(), line_no=LongType(), line_text=StringType())

WHOLE_FILE = layout(
    file_name=StringType(), modified_at=TimestampType(), file_text=StringType()
)

MESSAGE = layout(
    shard=LongType(),
    msg_offset=LongType(),
    appended_at=TimestampType(),
    payload=BinaryType(),
)

ABANDONED_EXPORT = layout(
    window_start=TimestampType(),
    window_end=TimestampType(),
    user_id=StringType(),
    user_session=StringType(),
    cart_count=LongType(),
)

SCORED_EXPORT = layout(
    window_start=TimestampType(),
    user_id=StringType(),
    user_session=StringType(),
    cart_count=LongType(),
    view_count=LongType(),
    total_cart_value=DoubleType(),
    propensity_score=IntegerType(),
    processed_at=TimestampType(),
)

FEATURES = layout(
    window_start=TimestampType(),
    user_id=StringType(),
    user_session=StringType(),
    cart_count=LongType(),
    view_count=LongType(),
    purchase_count=LongType(),
    total_cart_value=DoubleType(),
)
