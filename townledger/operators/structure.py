"""Budget composition: fiscal ratios, regional rollups, and revenue and special-fund sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    substring,
)

from townledger.categories import SPECIAL_FUND
from townledger.functions import array_from_exprs
from townledger.functions.money import cents, cents_to_millions, ratio, sum_or_zero
from townledger.lookups.taxonomy import Taxonomy
from townledger.operators.joins import union_by_name
from townledger.operators.ordering import filter_latest_month_per_year
from townledger.operators.totals import (
    REPORT_KEYS,
    classified_lines,
    named_cities,
    total_fund,
)

# Amount columns per special-fund source: (base amount, amount including bank accounts).
SPECIAL_FUND_SOURCES = {
    "other_funds": ("faktsik_amt", "faktsik_v2mb_amt"),
    "service_fees": ("faktspp_amt", "faktspp_v2mb_amt"),
    "other_own": ("faktsid_amt", "faktsid_v2mb_amt"),
}


def fiscal_ratios(reports: DataFrame) -> DataFrame:
    """Compute four ratios to total revenues (null unless revenues > 0) and interest coverage."""
    numerators = {
        "surplus_margin": "current_surplus",
        "transfer_share": "incoming_transfers",
        "staff_share": "-staff_costs",
        "capex_share": "-capex",
    }
    return reports.selectExpr(
        *REPORT_KEYS,
        *(
            f"IF(total_revenues > 0, coalesce({numerator}, 0) / total_revenues, NULL) AS {name}"
            for name, numerator in numerators.items()
        ),
        "IF(interest < 0, (current_surplus - interest) / -interest, NULL) AS interest_cover",
    )


def regional_rollup(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Roll up each category's non-null amounts and budget count by city, region and nation.

    Requires ``cod_budget``, whose first two characters are the region code. Rows are pre-aggregated
    to one per budget and month, with a column per category, which keeps later shuffles small and
    replaces distinct counts with plain counts. A budget can appear under multiple cities, so its
    rows are merged before counting at the region and nation levels.
    """
    sum_cols = [f"sum_{n}" for n in taxonomy.ids]
    category_aggs = (
        expr(f"sum(coalesce(cents, 0)) FILTER (WHERE category_id = {n}) AS {name}")
        for n, name in enumerate(sum_cols)
    )
    city_budgets = (
        classified_lines(ledger, taxonomy)
        .groupBy(*REPORT_KEYS, "cod_budget")
        .agg(*category_aggs)
    )
    budgets = city_budgets.groupBy("rep_period", "cod_budget").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )

    region_code = substring("cod_budget", 1, 2)
    city_totals = (
        city_budgets.withColumn("region_code", region_code)
        .groupBy(*REPORT_KEYS, "region_code")
        .agg(_aggregate_measures(sum_cols, "BIGINT"), lit("city").alias("geo_level"))
    )
    rollup_totals = (
        budgets.withColumn("region_code", region_code)
        .groupingSets(
            [["rep_period", "region_code"], ["rep_period"]], "rep_period", "region_code"
        )
        .agg(
            _aggregate_measures(sum_cols, "DECIMAL(19, 0)"),
            expr("IF(grouping(region_code) = 0, 'region', 'nation') AS geo_level"),
        )
    )
    return (
        union_by_name([city_totals, rollup_totals])
        .select("*", inline("measures"))
        .where("budget_count > 0")
        .select(
            "geo_level",
            "region_code",
            *REPORT_KEYS,
            *taxonomy.names(),
            cents_to_millions("cents").alias("value"),
            "budget_count",
        )
    )


def revenue_concentration(incomes: DataFrame) -> DataFrame:
    """Measure revenue concentration across income codes in each city's latest month per year.

    ``concentration`` is the Herfindahl index, and ``sources_to_80`` is the minimum number of codes
    that cover 80 percent of revenue. Only codes with a positive total count as sources.
    """
    code_totals = (
        total_fund(named_cities(incomes))
        .where("code IS NOT NULL AND fakt_amt IS NOT NULL")
        .groupBy(*REPORT_KEYS, "code")
        .agg(F.sum(cents("fakt_amt")).alias("cents"))
    )
    city_year_window = Window.partitionBy("city", "report_year")
    cumulative_window = city_year_window.orderBy(desc("cents"), "code")
    return (
        filter_latest_month_per_year(code_totals, "city")
        .where("cents > 0")
        .withColumns(
            {
                "total": F.sum("cents").over(city_year_window),
                "ahead": F.sum("cents").over(cumulative_window) - col("cents"),
            }
        )
        .groupBy(*REPORT_KEYS, "report_year")
        .agg(
            count("*").alias("source_count"),
            expr("min_by(code, ahead) AS top_code"),
            expr("max(cents / total) AS top_share"),
            expr("least(sum(pow(cents / total, 2)), 1) AS concentration"),
            # Count a source if the preceding ones sum to under 80%, compared in integer cents.
            expr("count_if(ahead < total - total div 5) AS sources_to_80"),
        )
        .drop("report_year")
    )


def special_fund_sources(expenses: DataFrame) -> DataFrame:
    """Return the amount and share of each of the three special-fund sources per city and month."""
    source_aggs = [
        struct(
            lit(source).alias("money_source"),
            sum_or_zero(cents(base_col)).alias("plain"),
            sum_or_zero(cents(coalesce(with_banks_col, base_col))).alias("with_banks"),
        ).alias(source)
        for source, (base_col, with_banks_col) in SPECIAL_FUND_SOURCES.items()
    ]
    total_sql = " + ".join(f"{source}.plain" for source in SPECIAL_FUND_SOURCES)
    return (
        expenses.where(f"fund_typ = '{SPECIAL_FUND}'")
        .groupBy(*REPORT_KEYS)
        .agg(*source_aggs)
        .select(
            *REPORT_KEYS,
            expr(f"{total_sql} AS total"),
            inline(array(*SPECIAL_FUND_SOURCES)),
        )
        .select(
            *REPORT_KEYS,
            "money_source",
            cents_to_millions("plain").alias("amount"),
            cents_to_millions("with_banks").alias("amount_with_banks"),
            ratio("plain", "total").alias("share"),
        )
    )


def _aggregate_measures(sum_cols: Sequence[str], sum_type: str) -> Column:
    """Aggregate the per-category sum columns into an array of ``cents`` and ``budget_count``."""
    return array_from_exprs(
        f"""struct({n} AS category_id,
                   CAST(sum(CAST({name} AS {sum_type})) AS DOUBLE) AS cents,
                   count({name}) AS budget_count)""" for n, name in enumerate(sum_cols)
    ).alias("measures")
