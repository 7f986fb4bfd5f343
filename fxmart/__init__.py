"""fxmart: a Spark-native payments mart.

Loads raw transactions and exchange rates day by day into partitioned
staging tables, removes exact repeats, quarantines rows that do not fit the
staging types, converts completed transactions to a base currency with exact
decimal arithmetic, and keeps a mart of per-day, per-currency totals, counts
and per-account averages.  Every step is a DataFrame job, so the same code
runs on one laptop core or a thousand executors.
"""

from fxmart.schemas import (
    BASE_CURRENCY,
    MART,
    RATES,
    REJECTS,
    TRANSACTIONS,
    TableSpec,
)

__all__ = ["BASE_CURRENCY", "MART", "RATES", "REJECTS", "TRANSACTIONS", "TableSpec"]
