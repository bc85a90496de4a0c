"""Default values for job parameters."""

# Years available in the dashboard.
BASE_YEARS = (2021, 2022, 2023)
SELECTABLE_YEARS = (2022, 2023, 2024)

# Initial dashboard settings.
BASE_YEAR = 2021
SELECTED_YEAR = 2024
DEFAULT_CITY = "Velmarosk"
PREVIEW_ROWS = 25

# Latest year with reported December data.
LAST_FULL_YEAR = 2023
