"""Optimization barriers that prevent Spark from repeating expensive computation.

Both helpers pass columns through a single-row generator. Values are unchanged, but Spark applies
neither filter pushdown nor column pruning across a generator's output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing expensive columns.

    Spark pushes a filter below a projection by inlining the projected expressions into it, which
    would, for example, parse every payload once per condition.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns))))


def enable_shuffle_reuse(aggregate: DataFrame) -> DataFrame:
    """Let multiple branches of a query share an aggregate while scanning its input only once.

    Spark reuses a shuffle only between identical plans, and would otherwise push different filters
    and column pruning into each branch.
    """
    return block_filter_pushdown(aggregate, *aggregate.columns)
