"""Readers for landed inputs and earlier tables."""

from pedalflow.sources.tables import read_table

__all__ = ["read_table"]
