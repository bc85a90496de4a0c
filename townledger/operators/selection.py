"""Build the data for both dashboard charts for a selected city, indicator and pair of years."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from townledger.operators import bridge, overlay
from townledger.operators.joins import union_by_name


def chart_rows(
    reports: DataFrame, city: str | None, indicator: str, years: tuple[int, int]
) -> DataFrame:
    """Return the 'line' chart points and 'bridge' chart bars for ``city``, or all cities if None.

    The bridge always uses the latest month across all cities, regardless of the city filter.
    """
    points = overlay.calendar_overlay(reports, indicator=indicator).selectExpr(
        "*", "'line' AS chart", "month(rep_period) AS pos", "indicator AS label"
    )
    bars = bridge.build_waterfall(bridge.latest_changes(reports, [years])).selectExpr(
        "*",
        "'bridge' AS chart",
        "make_date(selected_year, report_month, 1) AS rep_period",
        "bar AS label",
    )
    plot_cols = ("value", "accu", "prior", "direction", "is_last")
    chart_data = union_by_name([points, bars]).select(
        "city", "chart", "rep_period", "pos", "label", *plot_cols
    )
    return chart_data if city is None else chart_data.where(col("city") == city)
