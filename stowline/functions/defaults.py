"""Default values that represent "unknown" in a non-nullable destination."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stowline.functions.times import UNKNOWN_DATE
from stowline.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, TIME

_DEFAULTS = {
    BOOLEAN: "false",
    DOUBLE: "0D",
    INT: "0",
    LONG: "0L",
    TEXT: "''",
    TIME: f"TIMESTAMP_NTZ '{UNKNOWN_DATE}'",
}


def default_literal(col_name: str, data_type: DataType) -> str:
    """Return the SQL literal for a column's default: 0, false, an empty string or the Unix epoch."""
    if data_type not in _DEFAULTS:
        raise TypeError(
            f"There is no default for {col_name} of type {data_type.simpleString()}"
        )
    return _DEFAULTS[data_type]


def coalesce_default(col_name: str, data_type: DataType) -> Column:
    """Cast the column to `data_type` and fill nulls with that type's default."""
    return F.expr(
        f"coalesce(CAST(`{col_name}` AS {data_type.simpleString()}), {default_literal(col_name, data_type)})"
    )
