"""Explicit schemas for messages and tables. No schema is inferred from data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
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

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by those in `field_types`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Select the named fields from `schema` in the order given, ignoring duplicate names."""
    return StructType([schema[name] for name in dict.fromkeys(names)])


MESSAGE_ID = columns(msg_partition=INT, msg_offset=LONG)

# A raw message as stored by the broker. msg_time is in UTC.
TOPIC_RECORD = columns(
    msg_offset=LONG,
    msg_partition=INT,
    topic=TEXT,
    msg_time=TIME,
    msg_time_type=INT,
    msg_key=BINARY,
    msg_value=BINARY,
)

# The 43 fields of an item message, with the names and types that producers use.
# shk_id identifies the item, nm_id its product, chrt_id the product variant and gi_id the delivery.
ITEM_EVENT = columns(
    shk_id=LONG,
    wbsticker_id=LONG,
    barcode=TEXT,
    chrt_id=LONG,
    nm_id=LONG,
    dt=TEXT,
    employee_id=LONG,
    place_id=LONG,
    state_id=TEXT,
    office_id=LONG,
    wh_id=LONG,
    is_stock=BOOLEAN,
    is_podsort=BOOLEAN,
    box_id=LONG,
    container_id=LONG,
    transfer_box_id=LONG,
    pallet_id=LONG,
    place_name=TEXT,
    stage=LONG,
    street=LONG,
    section=LONG,
    rack=LONG,
    field=LONG,
    place_type_id=LONG,
    ext_barcode=LONG,
    no_wb_sticker=BOOLEAN,
    goods_sticker=LONG,
    goods_sticker_type=LONG,
    tare=LONG,
    tare_type=TEXT,
    gi_id=LONG,
    supplier_id=LONG,
    imei=LONG,
    serial_number=LONG,
    fur_mark=LONG,
    invdet_id=LONG,
    expire_dt=TEXT,
    has_excise=BOOLEAN,
    supplier_box_id=LONG,
    is_surplus=BOOLEAN,
    supplier_boxcode=TEXT,
    ext_ids=TEXT,
    correction_dt=TEXT,
)

# The two fields of a pair message.
PAIR_EVENT = select_fields(ITEM_EVENT, ["shk_id", "chrt_id"])

# An item message that was parsed but not cleaned.
ARCHIVED_EVENT = columns(
    select_fields(TOPIC_RECORD, ["msg_offset", "msg_partition", "msg_time"]), ITEM_EVENT
)

# The 20 columns of the item destination. dt is in the destination time zone (UTC+3).
ITEM_LOAD = columns(
    shk_id=LONG,
    barcode=TEXT,
    chrt_id=LONG,
    nm_id=LONG,
    dt=TIME,
    employee_id=LONG,
    place_id=LONG,
    state_id=TEXT,
    tare=LONG,
    tare_type=TEXT,
    gi_id=LONG,
    supplier_id=LONG,
    invdet_id=LONG,
    expire_dt=TIME,
    has_excise=INT,
    supplier_box_id=LONG,
    is_surplus=INT,
    ext_ids=TEXT,
    volume_sm=DOUBLE,
    entry=TEXT,
)

# The five columns of the pair destination.
PAIR_LOAD = columns(PAIR_EVENT, shk_id_new=LONG, chrt_id_new=LONG, entry=TEXT)

# Destination schemas with lineage columns for the source message and batch.
TRACED_ITEM_LOAD = columns(MESSAGE_ID, ITEM_LOAD, batch_id=LONG)
TRACED_PAIR_LOAD = columns(MESSAGE_ID, columns(batch_id=LONG), PAIR_LOAD)

# A rejected message, with its raw payload and rejection reason.
REJECTED_MESSAGE = columns(MESSAGE_ID, msg_time=TIME, msg_value=BINARY, rejection=TEXT)

# One measurement of a product's volume, in cubic centimetres.
PRODUCT_VOLUME = columns(nm_id=LONG, vol=DOUBLE)
VOLUME_VERSION = columns(PRODUCT_VOLUME, version_ts=TIME)
