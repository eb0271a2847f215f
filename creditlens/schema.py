"""Column names and fixed domain constants of the ratio data."""

from __future__ import annotations

# Ratios k1..k20, in k-number order.
K_COLUMNS: list[str] = [f"k{i}" for i in range(1, 21)]
# Headcount followed by the twenty ratios: the numeric measures of a filing.
MEASURE_COLUMNS: list[str] = ["empl_num"] + K_COLUMNS

# Fiscal years a valid filing may report.
FIRST_FISCAL_YEAR = 2005
LAST_FISCAL_YEAR = 2011

# Analyst rating scale: 1 (best) to 4 (worst).
RATINGS: list[int] = [1, 2, 3, 4]

# Firm-year key of filings and ratings.
FIRM_YEAR = ["firm_id", "fiscal_year"]


def k_number(column: str) -> int:
    """Sort key of a ratio column: k1 -> 1, ..., k20 -> 20, empl_num -> 0."""
    return int(column[1:]) if column.startswith("k") and column[1:].isdigit() else 0
