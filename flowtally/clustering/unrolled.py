"""Distances to a small number of centres, unrolled into arithmetic for whole-stage codegen.

A `transform` over an array of centres would be shorter, but Spark interprets higher-order
functions, which is about ten times slower. Instead, each centre coordinate and each distance is a
separate column. Expressions are SQL strings because fitting rebuilds them on every iteration: a
string reaches the JVM in one call, whereas a `Column` needs one call per operator.
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from flowtally.functions.names import quoted

# Maximum number of centre coordinates to unroll. Above this, a generated method approaches the
# JVM's 8,000-byte JIT compilation limit, and searching in Arrow batches is just as fast.
MAX_COORDINATES = 56

_INFINITY = "double('Infinity')"


def centre_column(centre: int, axis: int) -> str:
    """Return the column name for one coordinate of a centre."""
    return f"_centre{centre}_{axis}"


def with_centre_columns(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the centre coordinates to every row as constant columns.

    The values come from a single-row generator. Plain literals would be inlined in the generated
    code, so every k-means iteration would have to compile and warm up a new class.
    """
    fields = ", ".join(
        f"{float(value)!r}D AS {centre_column(*index)}"
        for index, value in np.ndenumerate(centres)
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def with_nearest_centre(
    df: DataFrame,
    ids: Sequence,
    coordinate_cols: Sequence[str],
    exclude_id_col: str | None = None,
) -> DataFrame:
    """Add each row's nearest centre as `_found_id` and the distance to it as `_found`.

    `ids` holds one SQL expression per centre, and ties go to the first. Both columns are null if
    no distance is finite.
    """
    distances = _build_distance_exprs(len(ids), len(coordinate_cols))
    if exclude_id_col:
        distances = {
            name: f"if({quoted(exclude_id_col)} <=> {centre_id}, {_INFINITY}, {distance})"
            for centre_id, (name, distance) in zip(ids, distances.items())
        }
    min_distance = f"least({', '.join(distances)}, {_INFINITY})"
    when_clauses = " ".join(
        f"WHEN {name} THEN {centre_id}" for name, centre_id in zip(distances, ids)
    )
    return (
        _with_distances(df, distances, coordinate_cols)
        .selectExpr("*", _with_optimizer_barrier(min_distance, "_least"))
        .selectExpr(
            f"* EXCEPT (_least, {', '.join(distances)})",
            f"CASE _least WHEN {_INFINITY} THEN null {when_clauses} END AS _found_id",
            f"if(_least < {_INFINITY}, _least, null) AS _found",
        )
    )


def with_distance_totals(
    df: DataFrame, n_centres: int, coordinate_cols: Sequence[str], radius: float
) -> DataFrame:
    """Add the number of centres within `radius` and the count and sum of the finite distances."""
    distances = _build_distance_exprs(n_centres, len(coordinate_cols))
    radius_literal = f"{min(float(radius), sys.float_info.max)!r}D"
    totals = {
        "_near": (f"if({name} <= {radius_literal}, 1D, 0D)" for name in distances),
        "_finite": (f"if({name} < {_INFINITY}, 1D, 0D)" for name in distances),
        "_finite_sum": (f"if({name} < {_INFINITY}, {name}, 0D)" for name in distances),
    }
    df = _with_distances(df, distances, coordinate_cols)
    for total_col, terms in totals.items():
        df = df.selectExpr("*", _with_optimizer_barrier(" + ".join(terms), total_col))
    return df.drop(*distances)


def _build_distance_exprs(n_centres: int, n_axes: int) -> dict[str, str]:
    """Map each centre's distance column name to its SQL expression."""

    def build_distance_expr(centre: int) -> str:
        deltas = (
            f"(_own{axis} - {centre_column(centre, axis)})" for axis in range(n_axes)
        )
        return "sqrt(" + " + ".join(f"{delta} * {delta}" for delta in deltas) + ")"

    return {
        f"_distance{centre}": build_distance_expr(centre) for centre in range(n_centres)
    }


def _with_distances(
    df: DataFrame, distances: dict[str, str], coordinate_cols: Sequence[str]
) -> DataFrame:
    """Replace the centre columns with distance columns."""
    # Non-nullable coordinates avoid a null check on every operator in the generated code.
    point_exprs = {
        f"_own{axis}": f"coalesce(double({quoted(name)}), double('NaN'))"
        for axis, name in enumerate(coordinate_cols)
    }
    temp_cols = [
        *point_exprs,
        *(
            centre_column(*index)
            for index in np.ndindex(len(distances), len(point_exprs))
        ),
    ]
    return df.selectExpr("*", *_alias_exprs(point_exprs)).selectExpr(
        f"* EXCEPT ({', '.join(temp_cols)})", *_alias_exprs(distances)
    )


def _alias_exprs(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def _with_optimizer_barrier(expression: str, name: str) -> str:
    """Wrap an expression in a single-row generator so it is not inlined into later filters."""
    return f"explode(array({expression})) AS {name}"
