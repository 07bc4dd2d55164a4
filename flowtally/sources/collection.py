"""Conversion of Python records to Arrow columns and DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing DDL strings such as `x DOUBLE, y DOUBLE`."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_arrow_columns(records: Sequence[tuple], schema: pa.Schema) -> list[pa.Array]:
    """Convert records to Arrow columns, raising if a record has the wrong number of fields."""
    fields = [field.with_name(str(index)) for index, field in enumerate(schema)]
    struct_array = pa.array(records, pa.struct(fields))
    if struct_array.null_count:
        raise ValueError("None is not a record")
    return struct_array.flatten()


def to_values(column: pa.Array) -> list:
    """Convert an Arrow column to a Python list, using the much faster NumPy path where possible."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if not pa.types.is_integer(column.type) and not pa.types.is_floating(column.type):
        return column.to_pylist()
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def from_collection(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame as a local relation, which has a known size and needs no Python worker."""
    spark_schema = as_struct(schema)
    columns = to_arrow_columns(list(map(tuple, records)), to_arrow_schema(spark_schema))
    return spark.createDataFrame(
        pa.table(columns, names=spark_schema.names), spark_schema
    )
