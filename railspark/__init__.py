"""railspark: Spark-native analytics for railway operations data.

The library works on a railway operations store kept as Parquet tables
(network, fleet, staff, rides, timetable, ticket sales) and offers
DataFrame -> DataFrame operators for ridership reporting, timetable
validation and repair, key allocation, audited deletes, integrity checks,
schedule and seat expansion, and a few streaming jobs.

Layout:

* ``railspark.sources``    declared schemas, typed reads, appends, snapshots.
* ``railspark.functions``  column expressions (direction, travel order, time).
* ``railspark.operators``  set-based operators over the tables.
* ``railspark.plans``      reports and runnable jobs ``(spark, root, ...)``.
* ``railspark.streaming``  Structured Streaming jobs.
"""

from railspark.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
