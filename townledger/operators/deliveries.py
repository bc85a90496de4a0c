"""Track export arrival times by the city and month that the sender declares."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    date_diff,
    explode,
    expr,
    greatest,
    isnull,
    last_day,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from townledger.categories import CATEGS, EXPENSE, INCOME
from townledger.functions import typed_literal
from townledger.functions.periods import within_periods
from townledger.operators.joins import union_by_name
from townledger.operators.totals import REPORT_KEYS, total_fund

DELIVERY_COLUMNS = ("file_id", "received_at", "budget_item", "sender", "rep_period")
IS_LEDGER = "budget_item IN ('INCOMES', 'EXPENSES')"


def pair_exports(files: DataFrame) -> DataFrame:
    """Pair the first income and expense files per sender and month, with their completion time.

    ``files`` may be a streaming DataFrame. Taking the minimum per budget item needs neither a
    stream-stream join nor deduplication state, and unmatched months are emitted immediately.
    """

    def get_first_delivery(budget_item: str) -> Column:
        delivery = struct("received_at", "file_id")
        return F.min(when(col("budget_item") == budget_item, delivery))

    status = (
        when(isnull("incomes"), "awaiting_incomes")
        .when(isnull("expenses"), "awaiting_expenses")
        .otherwise("complete")
    )
    last_received_at = greatest("incomes.received_at", "expenses.received_at")
    return (
        files.where(f"sender IS NOT NULL AND {IS_LEDGER}")
        .groupBy("sender", "rep_period")
        .agg(
            get_first_delivery("INCOMES").alias("incomes"),
            get_first_delivery("EXPENSES").alias("expenses"),
        )
        .select(
            "sender",
            "rep_period",
            col("incomes.file_id").alias("income_file_id"),
            col("expenses.file_id").alias("expense_file_id"),
            when(status == "complete", last_received_at).alias("complete_at"),
            status.alias("status"),
        )
    )


def delivery_status(
    files: DataFrame,
    usable_ids: DataFrame,
    ledger: DataFrame,
    cities: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Report ledger completeness and delivery delay for every expected city and month.

    Covers ``cities`` plus all senders. Months range from the earliest declared by any file to the
    latest that has ended or been declared by ``as_of``, which defaults to the latest receipt date.
    A ledger counts as received if its table already has that city and month, or once the first file
    in ``usable_ids`` arrives. ``delay_days`` runs from month end to ``complete_at``, which is null
    if no file was needed. For incomplete months, ``days_overdue`` runs from month end to ``as_of``.
    """
    received_date = col("received_at").cast("date")
    files = files.where(f"sender IS NOT NULL AND {IS_LEDGER}")
    files = files.where(received_date <= as_of) if as_of else files
    cutoff_date = lit(as_of) if as_of else F.max(received_date)
    last_period = greatest(
        F.max("rep_period"), add_months(trunc(cutoff_date, "month"), -1)
    )
    month_range = sequence(
        trunc(F.min("rep_period"), "month"), last_period, expr("INTERVAL 1 MONTH")
    )
    as_of, months = files.agg(cutoff_date, coalesce(month_range, array())).first()
    deliveries = (
        files.distinct()
        .join(
            usable_ids.distinct().withColumn("is_usable", lit(True)), "file_id", "left"
        )
        .selectExpr("*", "sender AS city", "left(budget_item, 3) AS categ")
    )
    expected_reports = (
        union_by_name([cities.select("city"), files.selectExpr("sender AS city")])
        .distinct()
        .withColumn(
            "rep_period", explode(typed_literal(list(map(str, months)), "array<date>"))
        )
        .withColumn("is_due", lit(True))
    )
    stored_lines = (
        total_fund(ledger)
        .where(within_periods(months))
        .selectExpr("*", "true AS is_stored")
    )

    def is_received(categ: str) -> Column:
        return expr(f"count_if(categ = '{categ}' AND (is_stored OR is_usable)) > 0")

    def get_required_delivery_time(categ: str) -> Column:
        first_received_at = expr(
            f"min(received_at) FILTER (WHERE categ = '{categ}' AND is_usable)"
        )
        return when(
            expr(f"count_if(categ = '{categ}' AND is_stored) = 0"), first_received_at
        )

    is_complete = is_received(INCOME) & is_received(EXPENSE)
    month_end = last_day("rep_period")
    status = (
        when(is_complete, "complete")
        .when(is_received(INCOME), "awaiting_expenses")
        .when(is_received(EXPENSE), "awaiting_incomes")
        .otherwise("awaiting_both")
    )
    complete_at = when(is_complete, greatest(*map(get_required_delivery_time, CATEGS)))
    days_overdue = greatest(date_diff(lit(as_of), month_end), lit(0))
    return (
        union_by_name([expected_reports, deliveries, stored_lines])
        .withColumn("rep_period", trunc("rep_period", "month"))
        .groupBy(*REPORT_KEYS)
        .agg(
            bool_or("is_due").alias("is_due"),
            status.alias("status"),
            complete_at.alias("complete_at"),
            date_diff(complete_at.cast("date"), month_end).alias("delay_days"),
            when(~is_complete, days_overdue).alias("days_overdue"),
            (count("file_id") - count("is_usable")).alias("unusable_count"),
        )
        .where("is_due")
        .drop("is_due")
    )
