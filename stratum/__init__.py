"""stratum: bronze / silver / gold warehouse jobs for an online shop, on stock Spark.

Every job is a function from DataFrames (or table locations) to a DataFrame. Raw order,
customer, product and click data become cleaned, historically accurate reporting tables:
latest-wins deduplication, quality gates, upserts, type 2 dimensions, point-in-time joins,
stored and incrementally refreshed reports, masking and row filters.
"""

from stratum.session import build_session, shared_dir, use_utc

__all__ = ["build_session", "shared_dir", "use_utc"]
