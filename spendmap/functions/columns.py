"""Computing expensive columns once per row.

Catalyst substitutes a projected expression into every later filter, join
key and projection that uses it, so a parse built from regular expressions
can run several times per row. A one-row generator (``inline`` of a
single-element array) is a barrier the optimizer does not collapse: the
expressions inside it run exactly once per row, inside whole-stage code
generation, and later operators read the results as plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df``, each evaluated once per row."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
