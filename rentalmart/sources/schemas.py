"""Schema definitions and schema validation for the operational tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)


class SchemaError(ValueError):
    """Raised when a required column is missing or can't be losslessly cast to its declared type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "city": columns(city_id=BIGINT, city=TEXT, country_id=BIGINT, country=TEXT),
    "staff": columns(staff_id=BIGINT, store_id=BIGINT, username=TEXT),
    "role_grant": columns(grantee=TEXT, kind=TEXT, grant_name=TEXT),
    "address": columns(
        address_id=BIGINT,
        address=TEXT,
        address2=TEXT,
        district=TEXT,
        city_id=BIGINT,
        postal_code=TEXT,
        phone=TEXT,
        last_update=TIME,
    ),
    "rental_customer": columns(
        customer_id=BIGINT,
        store_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        address_id=BIGINT,
        activebool=FLAG,
        create_date=DATE,
        last_update=TIME,
        active=INT,
    ),
    "film": columns(
        film_id=BIGINT,
        title=TEXT,
        description=TEXT,
        release_year=INT,
        categories=ArrayType(TEXT),
    ),
    "film_actor": columns(
        film_id=BIGINT, actor_id=BIGINT, first_name=TEXT, last_name=TEXT
    ),
    "inventory": columns(inventory_id=BIGINT, film_id=BIGINT, store_id=BIGINT),
    "rental": columns(
        rental_id=BIGINT,
        rental_date=TIME,
        inventory_id=BIGINT,
        customer_id=BIGINT,
        staff_id=BIGINT,
        return_date=TIME,
        last_update=TIME,
    ),
    "payment": columns(
        payment_id=BIGINT,
        customer_id=BIGINT,
        staff_id=BIGINT,
        rental_id=BIGINT,
        amount=MONEY,
        payment_date=TIME,
    ),
    "desk_request": columns(
        seq=BIGINT,
        ts=TIME,
        kind=TEXT,
        username=TEXT,
        customer_id=BIGINT,
        inventory_id=BIGINT,
        staff_id=BIGINT,
        amount=MONEY,
        rental_id=BIGINT,
        rent_seq=BIGINT,
        fragment=TEXT,
        store_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        address=TEXT,
        city=TEXT,
        district=TEXT,
        phone=TEXT,
        address2=TEXT,
        postal_code=TEXT,
    ),
    "change_log": columns(
        seq=BIGINT,
        ts=TIME,
        received_ts=TIME,
        source_table=TEXT,
        op=TEXT,
        rental_id=BIGINT,
        payment_id=BIGINT,
        inventory_id=BIGINT,
        customer_id=BIGINT,
        staff_id=BIGINT,
        store_id=BIGINT,
        film_id=BIGINT,
        address_id=BIGINT,
        rental_date=TIME,
        return_date=TIME,
        last_update=TIME,
        amount=MONEY,
        payment_date=TIME,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        activebool=FLAG,
        create_date=DATE,
        active=INT,
        username=TEXT,
    ),
}

# Columns that may be missing from a file, in which case they are read as null.
OPTIONAL_COLUMNS = {"desk_request": ("address2", "postal_code")}

# Tables included in a snapshot of the business data. Logs and grants are excluded.
SNAPSHOT_TABLES = (
    "city",
    "staff",
    "address",
    "rental_customer",
    "film",
    "film_actor",
    "inventory",
    "rental",
    "payment",
)

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), INT, BIGINT]


def get_key_column(table_name: str) -> str:
    """Return the name of the table's key column, which is always its first column."""
    return SCHEMAS[table_name].names[0]


def can_upcast(from_type: DataType, to_type: DataType) -> bool:
    """Return whether `from_type` can be losslessly upcast to `to_type`."""
    if from_type in _INTEGERS_BY_WIDTH and to_type in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(from_type) <= _INTEGERS_BY_WIDTH.index(to_type)
    if isinstance(from_type, DecimalType) and isinstance(to_type, DecimalType):
        return (
            0
            <= to_type.scale - from_type.scale
            <= to_type.precision - from_type.precision
        )
    if isinstance(from_type, ArrayType) and isinstance(to_type, ArrayType):
        return can_upcast(from_type.elementType, to_type.elementType)
    return from_type == to_type


def check_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise a `SchemaError` listing any missing or incompatible columns. Extra columns are ignored."""
    errors = []
    for field in SCHEMAS[table_name]:
        if field.name not in actual_schema.names:
            if field.name not in OPTIONAL_COLUMNS.get(table_name, ()):
                errors.append(f"column {field.name} is missing")
        elif not can_upcast(
            actual_type := actual_schema[field.name].dataType, field.dataType
        ):
            expected_type = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}")
