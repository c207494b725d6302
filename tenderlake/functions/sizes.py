"""In-memory size estimation for decoded rows, since file size is not a reliable proxy."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

# Overhead in bytes per value, per nested value header, and per hash table entry.
_VALUE, _HEADER, _ENTRY = 8, 16, 48


def _fields_size_sql(prefix: str, schema: StructType) -> str:
    escaped = {name: name.replace("`", "``") for name in schema.names}
    sizes = [
        _value_size_sql(f"{prefix}`{escaped[field.name]}`", field.dataType)
        for field in schema
    ]
    return " + ".join([f"{_HEADER}L", *sizes])


def _value_size_sql(expr: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            return f"({_VALUE}L + coalesce(octet_length({expr}), 0))"
        case StructType():
            return f"({_fields_size_sql(f'{expr}.', data_type)})"
        case ArrayType(elementType=NumericType()):
            return f"({_HEADER}L + {_VALUE}L * coalesce(array_size({expr}), 0))"
        case ArrayType(elementType=element_type):
            sum_sql = f"aggregate({expr}, 0L, (total, one) -> total + {_value_size_sql('one', element_type)})"
            return f"({_HEADER}L + coalesce({sum_sql}, 0))"
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            return _value_size_sql(f"map_entries({expr})", ArrayType(entry_type))
        case UserDefinedType() | VariantType():
            return _value_size_sql(f"string({expr})", StringType())
        case _:
            return f"{_VALUE}L"


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the rows' size in bytes as the build side of a join."""
    return F.expr(
        f"coalesce(sum({_ENTRY} + {_fields_size_sql('', schema)}), 0) AS total_bytes"
    )
