"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, struct


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so that downstream filters cannot inline it. Use in `withColumn`.

    Predicate pushdown through a projection copies the projected expression into every place the
    filter references it, so a line would be parsed repeatedly. Filters on a generator's output
    are not pushed below the generator.
    """
    return explode(array(expr))


def prevent_inlining_all(**values: Column) -> Column:
    """Like `prevent_inlining`, but for multiple named columns. Use in `select`."""
    return inline(array(struct(*(expr.alias(name) for name, expr in values.items()))))
