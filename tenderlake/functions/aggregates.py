"""Aggregates and labels shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, zeroifnull

from tenderlake.vocabulary import ALL

MONEY_TOTAL_TYPE = "decimal(30,2)"


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def rollup_label(col_name: str) -> Column:
    """Label rollup or cube subtotal rows as 'all'. The grouping column must have no null inputs."""
    return coalesce(col_name, lit(ALL)).alias(col_name)
