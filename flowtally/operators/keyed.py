"""Sum aggregations by key, with fields selected by position or by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flowtally.functions.names import quoted

Field = int | str


def field_name(df: DataFrame, field: Field) -> str:
    """Resolve a field name or zero-based position to a column name."""
    names = df.columns
    if field in names:
        return field
    if type(field) is int and 0 <= field < len(names):
        return names[field]
    raise ValueError(f"there is no field {field!r} among {names}")


def field_column(df: DataFrame, field: Field) -> Column:
    """Return the column expression for a field."""
    return F.col(quoted(field_name(df, field)))


def field_sum(df: DataFrame, field: Field) -> Column:
    """Return the sum of a numeric field, ignoring nulls. Integers are summed as 64-bit values."""
    name = field_name(df, field)
    if not isinstance(df.schema[name].dataType, NumericType):
        raise ValueError(f"the field {name!r} is not numeric")
    return F.sum(quoted(name))


def with_unit_count(df: DataFrame, name: str = "count") -> DataFrame:
    """Add a count column set to 1, so that downstream sums also count rows."""
    return df.withColumn(name, F.lit(1).cast("bigint"))


def group_sum(df: DataFrame, key: Field, value: Field) -> DataFrame:
    """Return one row per key, including the null key, with the sum of its values as `total`.

    Map-side partial aggregation means that even a hot key shuffles only one row per task.
    """
    return df.groupBy(field_column(df, key)).agg(field_sum(df, value).alias("total"))
