"""Iterative computations that keep their state in a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from flowtally.sources.scratch import truncate_lineage


def validate_rounds(rounds: int) -> None:
    """Raise `ValueError` if `rounds` is less than 1."""
    if rounds < 1:
        raise ValueError(f"at least one round is needed, not {rounds}")


def iterate(
    initial_state: DataFrame, step: Callable[[DataFrame], DataFrame], rounds: int
) -> DataFrame:
    """Apply `step` to the state exactly `rounds` times and return the final state.

    Every iteration ends in a reliable checkpoint, so the lineage never spans more than one
    iteration, and losing an executor requires recomputing at most part of one.
    """
    validate_rounds(rounds)
    state = initial_state
    for _ in range(rounds):
        state = truncate_lineage(step(state))
    return state
