"""Exact net price movement over keyed tick data, as Spark DataFrame jobs.

The package measures, for every record key and every event-time window, how far
the price moved: the last price in the window minus the last price before the
window opened (or the window's own first price on a cold start).  The same
calculation runs as a batch DataFrame query and as a restartable Structured
Streaming job that keeps a durable, queryable table of results.

Sub-packages:

* ``sources``   - reading tables, message logs and the stand-in event ticks
* ``functions`` - column expressions (event time, window bounds, JSON payloads)
* ``operators`` - DataFrame-to-DataFrame building blocks (validation, scans,
  windowing, price movement, lateness, result tables)
* ``plans``     - whole jobs that read a folder of tables and return a result
* ``streaming`` - the continuous job and its stateful per-key function
"""

from tickmove.spec import Hopping

__all__ = ["Hopping"]
