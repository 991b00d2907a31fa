"""Release-cadence analytics on Spark.

The package turns raw changelog page snapshots into a table of dated, typed
release-note entries, measures the gaps between each product's release days,
fits one time-series model per product to predict its next release with an
80% range, and shapes chart-ready timeline datasets, in batch or as new page
snapshots stream in.

Layout:

* ``sources``   -- reading and writing tables with declared schemas.
* ``functions`` -- column expressions (date parsing, links, recoding, dates).
* ``operators`` -- DataFrame -> DataFrame transformations.
* ``models``    -- per-product gap forecasting (fixed and automatic ARIMA).
* ``plans``     -- jobs that read a folder of tables and run an operator chain.
* ``streaming`` -- Structured Streaming versions of the refresh jobs.
"""

__version__ = "0.1.0"
