"""Predefined queries: functions that take a SparkSession and landing folder and return a DataFrame.

Queries that run a job use a new scratch warehouse and return the output read back from it. Each
module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, which serves as both a
specification and a correctness check.
"""

from datetime import date

# Default run date and campaign keyword for queries.
DEFAULT_RUN_DATE = date(2026, 6, 23)
DEFAULT_KEYWORD = "promo"
