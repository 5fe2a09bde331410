"""sharetally: web-content engagement analytics on Spark.

The package turns stored responses of social, bookmarking and page-view
services into typed metric, bookmark, comment, tag and star tables, pivots
them into one summary row per article, rolls them up into site totals and a
daily KPI series, plans which articles are due for a refresh, keeps the
latest response per stored object in batch or as a stream, and reads counts
out of stored rendered pages.  Every step is a DataFrame transformation, so
Catalyst plans it and the work runs on the executors.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
