"""Text formats for job output records. Values are not quoted or escaped."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.functions.geometry import coordinate
from flowtally.functions.names import as_column

# Before Java 19, a cast formats some doubles with extra digits (2e23 as 1.9999999999999998E23).
# Jackson, which ships with Spark, uses the same notation with the fewest digits.
_SHORTEST_DOUBLE = ("com.fasterxml.jackson.core.io.NumberOutput", "toString")


def format_double(value: Column | str) -> Column:
    """Format a double as its shortest round-trip string: `24.0`, `2.5E-4`, or `NaN` for null."""
    return F.java_method(*map(F.lit, _SHORTEST_DOUBLE), coordinate(value), F.lit(True))


def format_tuple_record(
    word: Column | str = "word", count: Column | str = "count"
) -> Column:
    """Format a word count as `(cat,2)`."""
    return F.concat(
        F.lit("("), _to_string(word), F.lit(","), _to_string(count), F.lit(")")
    )


def format_named_record(
    word: Column | str = "word", count: Column | str = "count"
) -> Column:
    """Format a word count as `WC{word='cat', count=2}`."""
    return F.concat(
        F.lit("WC{word='"),
        _to_string(word),
        F.lit("', count="),
        _to_string(count),
        F.lit("}"),
    )


def format_point_record(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Format a point as `1.2 2.3`."""
    return F.concat_ws(" ", format_double(x), format_double(y))


def format_centre_record(centre_id: Column | str = "id") -> Column:
    """Format a centre's id and coordinates as `1 6.2 3.2`."""
    return F.concat_ws(" ", _to_string(centre_id), format_point_record())


def format_assignment_record(cluster_id: Column | str = "cluster_id") -> Column:
    """Format a point's cluster id and coordinates as `(1,1.2 2.3)`."""
    return format_tuple_record(cluster_id, format_point_record())


def _to_string(value: Column | str) -> Column:
    return F.coalesce(as_column(value).cast("string"), F.lit("null"))
