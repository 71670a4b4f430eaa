"""panelfold: prediction and backtesting on panel data, built on Spark DataFrames.

A panel is a table with one row per entity and period.  The library splits a
panel by time, fits preprocessing on past rows only, measures feature
association, clusters and selects features, fits linear and boosted-tree
models with time-aware tuning, and scores forecasts as long-short portfolios.

Every operator takes and returns DataFrames.  Windows, models and
hyper-parameters are key columns, so one Spark plan serves all of them.
"""

__version__ = "0.1.0"
