"""panelcast: player performance forecasting on Spark.

The library turns landed basketball game logs into per-player history
features, splits them reproducibly, fits linear, boosted and two-stage
(rate x minutes) regression models with Spark ML and returns metrics and
diagnostics as DataFrames.

Sub-packages:

* ``functions`` - column expressions (date parsing, matchup rules, ratios).
* ``operators`` - skew-safe history operators: positions, blocked windows,
  prefix scans, hash splits, validation rules.
* ``sources`` - table readers, ingest, CSV parsing and export.
* ``plans`` - feature tables, models, reports and diagnostics.
* ``streaming`` - Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"
