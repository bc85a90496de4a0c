"""Month-end close: merge new exports and corrections into the ledgers and detect restatements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, every, isnotnull, isnull, lit, struct, when

from townledger.categories import (
    CAPITAL_CATEGORIES,
    CORE_CATEGORIES,
    EXPENSE,
    INCOME,
    RANKING_INDICATORS,
    REVENUE_CATEGORIES,
)
from townledger.lookups.taxonomy import CATEGORY_ID, Taxonomy
from townledger.operators.exact_sums import exact_total, sum_by_limb
from townledger.operators.joins import join_on, salted_join, union_by_name
from townledger.operators.revisions import (
    BUDGET_REPORT_KEYS,
    DELIVERY_ORDER,
    LINE_KEYS,
    REVISION_ORDER,
    apply_revisions,
    get_latest_versions,
    replace_reports,
)
from townledger.operators.totals import REPORT_KEYS, category_totals, total_fund
from townledger.workspace import written


def build_closing_ledger(
    incomes: DataFrame,
    expenses: DataFrame,
    export_lines: DataFrame,
    revisions: DataFrame,
) -> DataFrame:
    """Build a combined ledger by applying each report's latest export, then the corrections.

    ``export_lines`` are the loadable export rows; their ``amount_text`` is preserved. Corrections
    received no later than an export are ignored because the export already includes them.
    """
    deliveries = export_lines.select(*BUDGET_REPORT_KEYS, *DELIVERY_ORDER)
    latest_deliveries = written(
        get_latest_versions(deliveries, BUDGET_REPORT_KEYS, DELIVERY_ORDER)
    )
    null_amount_text = lit(None).cast("string").alias("amount_text")

    def merge_exports(ledger: DataFrame, budget_item: str) -> DataFrame:
        item_filter = col("budget_item") == budget_item
        base = total_fund(ledger).select("*", null_amount_text)
        return replace_reports(
            base, export_lines.where(item_filter), latest_deliveries.where(item_filter)
        )

    export_times = latest_deliveries.where("budget_item = 'INCOMES'").selectExpr(
        "cod_budget", "rep_period", "received_at AS exported_at"
    )
    latest_revisions = written(
        get_latest_versions(total_fund(revisions), LINE_KEYS, REVISION_ORDER)
    )
    joined = salted_join(
        latest_revisions,
        export_times,
        ["cod_budget", "rep_period"],
        ["cod_inco"],
        "left",
    )
    active_revisions = joined.where("exported_at IS NULL OR exported_at < received_at")
    corrected = apply_revisions(
        merge_exports(incomes, "INCOMES"),
        written(active_revisions).select("*", null_amount_text),
    )
    ledgers = {
        INCOME: corrected.withColumnRenamed("cod_inco", "code"),
        EXPENSE: merge_exports(expenses, "EXPENSES").withColumnRenamed(
            "cod_cons_ek", "code"
        ),
    }
    return union_by_name(
        df.withColumn("categ", lit(categ)) for categ, df in ledgers.items()
    )


def exact_indicators(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute ``ranking_indicators`` from ``build_closing_ledger`` output of arbitrary precision.

    Ledger rows are first aggregated in cents. Those totals and the exported amounts are then
    summed as arbitrary-precision decimals.
    """
    category_keys = [*REPORT_KEYS, CATEGORY_ID]
    ledger_totals = category_totals(ledger.where("amount_text IS NULL"), taxonomy)
    export_lines = total_fund(ledger).where("amount_text IS NOT NULL")
    amount_text_expr = f"string(IF(categ = '{EXPENSE}', -cents, cents) * 0.01BD)"
    amount_dfs = [
        ledger_totals.selectExpr(*category_keys, f"{amount_text_expr} AS amount_text"),
        export_lines.select(
            *REPORT_KEYS, taxonomy.classify().alias(CATEGORY_ID), "amount_text"
        ),
    ]
    all_non_null = every(isnotnull("place")).over(Window.partitionBy(*category_keys))
    signed_digits = when(taxonomy.categ() == EXPENSE, -col("digits")).otherwise(
        col("digits")
    )
    indicator_filters = {
        "income": taxonomy.is_any_of(REVENUE_CATEGORIES),
        "core_income": taxonomy.is_any_of(CORE_CATEGORIES),
        "op_surplus": ~taxonomy.is_any_of(CAPITAL_CATEGORIES),
    }
    return (
        sum_by_limb(union_by_name(amount_dfs), category_keys, col("amount_text"))
        .repartition(*REPORT_KEYS)
        .withColumns(
            {"digits": signed_digits}
            | {name: all_non_null & cond for name, cond in indicator_filters.items()}
        )
        .groupBy(*REPORT_KEYS)
        .agg(
            *(
                exact_total(exponent=-6, where=name).alias(name)
                for name in indicator_filters
            )
        )
    )


def with_status(release: DataFrame, previous: DataFrame) -> DataFrame:
    """Mark each indicator row as 'new', 'restated' or 'unchanged' since the previous release."""
    baseline = previous.select(
        *REPORT_KEYS, struct(*RANKING_INDICATORS).alias("before")
    )
    status = (
        when(isnull("before"), "new")
        .when(col("before") == struct(*RANKING_INDICATORS), "unchanged")
        .otherwise("restated")
    )
    return join_on(release, baseline, REPORT_KEYS, "left").select(
        *release.columns, status.alias("status")
    )
