"""Event and purchase analytics on Spark.

Keeps a user dimension current from a change feed, enriches event streams
with it, joins purchases to product orders and payments in one wide table,
and maintains activity and revenue rollups, masked views, access and quota
audits, backfills and data-quality checks.
"""

__version__ = "0.1.0"
