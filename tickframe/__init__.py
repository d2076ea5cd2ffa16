"""tickframe: market-data collection and analysis jobs on Apache Spark.

The package turns raw landing tables of a market-data collector (ticker polls,
paged candle backfills, a trade feed and an old JSON Lines price archive) into
validated tick histories, de-duplicated OHLCV candle tables, quality reports,
rolling features and a direction classifier, for many products at once.

Every job is a function over DataFrames so that Catalyst plans the work and
Spark distributes it; paths, clocks and seeds are arguments.
"""

__all__ = ["session", "schemas"]
