"""String casts for any data type, used to combine files with mismatched column types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, to_json, transform
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from citegraph.functions.columns import quote_identifier

LIST_SEPARATOR = ","


def cast_to_string(value: Column, data_type: DataType) -> Column:
    """Cast to string, joining non-null array elements with commas and serialising structs and maps as JSON."""
    if isinstance(data_type, ArrayType):
        if not isinstance(data_type.elementType, StringType):
            value = transform(
                value, lambda element: cast_to_string(element, data_type.elementType)
            )
        return array_join(value, LIST_SEPARATOR)
    if isinstance(data_type, (StructType, MapType)):
        return to_json(value, {"ignoreNullFields": "false"})
    return value.try_cast("string")


def cast_columns_to_string(table: DataFrame) -> DataFrame:
    """Apply `cast_to_string` to every column, preserving nulls."""
    return table.select(
        *(
            cast_to_string(col(quote_identifier(f.name)), f.dataType).alias(f.name)
            for f in table.schema
        )
    )
