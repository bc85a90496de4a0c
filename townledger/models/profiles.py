"""Spending profiles: expense shares by category, which make cities of any size comparable."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from townledger.categories import EXPENSE
from townledger.errors import InputError
from townledger.functions import array_from_exprs
from townledger.functions.money import row_sum
from townledger.functions.periods import within_periods
from townledger.lookups.taxonomy import Taxonomy
from townledger.operators.totals import classified_lines, named_cities


def spending_profiles(expenses: DataFrame, taxonomy: Taxonomy, year: int) -> DataFrame:
    """Return each named city's ``profile``: the expense category shares in its December report.

    A missing or negative category counts as 0, and cities with no spending are excluded.
    """
    spending_exprs = {
        f"spent_{category_id}": f"greatest(sum(-cents) FILTER (WHERE category_id = {category_id}), 0)"
        for category_id, category in enumerate(taxonomy.categories)
        if category.categ == EXPENSE and category.label is not None
    }
    if not spending_exprs:
        raise InputError("the category lookup has no expense categories")
    return (
        named_cities(expenses)
        .where(within_periods([date(year, 12, 1)]))
        .transform(classified_lines, taxonomy)
        .groupBy("city")
        .agg(*(expr(sql).alias(name) for name, sql in spending_exprs.items()))
        .withColumn("total", row_sum(*spending_exprs))
        .where("total > 0")
        .select(
            "city",
            array_from_exprs(f"{name} / total" for name in spending_exprs).alias(
                "profile"
            ),
        )
    )
