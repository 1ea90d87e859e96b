"""Default extract date and rules for the reports, pinned so results do not change over time."""

from datetime import date

from vidalens.rules import Rules

EXTRACT_DATE = date(2024, 6, 30)
EXTRACT_RULES = Rules(year=EXTRACT_DATE.year)
