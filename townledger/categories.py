"""Budget report constants: ledger types, fund types, top-level categories and indicators."""

INCOME = "INC"
EXPENSE = "EXP"
CATEGS = (INCOME, EXPENSE)

GENERAL_FUND = "C"
SPECIAL_FUND = "S"
TOTAL_FUND = "T"
FUNDS = (GENERAL_FUND, SPECIAL_FUND, TOTAL_FUND)

# Maps each label in the top-level category lookup to its mart column.
CATEGORY_COLUMNS = {
    "Tax revenues": "tax_revenues",
    "Non-tax revenues": "non_tax_revenues",
    "Capital revenues": "capital_revenues",
    "Incoming transfers": "incoming_transfers",
    "Staff costs": "staff_costs",
    "Purchases of materials": "purchases_of_materials",
    "Other opex": "other_opex",
    "Utility payments": "utility_payments",
    "Capex": "capex",
    "Interest": "interest",
    "Outgoing transfers": "outgoing_transfers",
}

# Categories included in total revenues.
REVENUE_CATEGORIES = ("Tax revenues", "Non-tax revenues", "Incoming transfers")

# A city's own-source revenue categories.
CORE_CATEGORIES = ("Tax revenues", "Non-tax revenues")

# Categories excluded from the current surplus.
CAPITAL_CATEGORIES = ("Capital revenues", "Capex")

# Categories included in the current surplus, in bridge chart order.
CURRENT_CATEGORIES = (
    "Tax revenues",
    "Non-tax revenues",
    "Incoming transfers",
    "Staff costs",
    "Purchases of materials",
    "Other opex",
    "Utility payments",
    "Outgoing transfers",
    "Interest",
)

# Maps each line chart indicator to its mart column.
CHART_INDICATORS = {
    "Total revenues": "total_revenues",
    "Current surplus": "current_surplus",
}

# Maps each ranking indicator column to its display name in captions.
RANKING_INDICATORS = {
    "income": "Revenues",
    "core_income": "Core revenues (without transfers)",
    "op_surplus": "Operating surplus",
}
