"""pitlane: a Spark-native lakehouse for motor-racing data.

It ingests dated deliveries of eight racing datasets into typed Parquet
tables, keeps them current with keyed upserts and partition overwrites,
answers point-in-time questions from change tables, and builds race results,
season standings and all-time driver and team rankings. Everything is written
with Spark's DataFrame and SQL APIs so that Catalyst plans the work.
"""

__all__ = ["context", "datasets"]
