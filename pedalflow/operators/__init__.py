"""Reusable DataFrame operators: top-1 per key, change detection, runs, intervals."""

from pedalflow.operators.ordering import first_per_key, global_row_number, number_rows

__all__ = ["first_per_key", "global_row_number", "number_rows"]
