"""wxstar: a Spark-native weather ETL and analytics library.

Landed forecast-API responses and flat landed daily rows are cleaned, enriched
with calendar and condition attributes, deduplicated, checked and published as
a four-table star schema (date, location and condition dimensions plus one fact
table). A newest-wins daily history, streaming ingestion and a set of analytical
reports sit beside the star. Every function takes and returns Spark DataFrames;
only the job functions in :mod:`wxstar.jobs` run actions.
"""

__all__ = ["schemas", "session"]
