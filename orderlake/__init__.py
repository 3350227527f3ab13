"""Spark-native analytics for online-retail orders.

The package reads order records from the sharded order stream, the raw JSON
zone and the typed line zone, cleans and enriches them, keeps keyed
current-state tables, and computes business summaries, dashboard tables,
data-quality audits and telemetry alarms.  Every job is a DataFrame or
Structured Streaming plan; the modules are:

* ``functions`` - column-expression rules (time parsing, rule sets, money).
* ``sources``   - table readers, raw-zone scanning and lake writers.
* ``operators`` - DataFrame-to-DataFrame operators (cleaning, summaries,
  dashboards, keyed lookups, audits, monitoring).
* ``plans``     - runnable jobs that read tables under a root folder.
* ``streaming`` - Structured Streaming jobs (order ingest, live summaries,
  streaming alarms).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
