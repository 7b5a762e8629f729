"""washboard: retail sell-out analytics for washing machines on Apache Spark.

The package loads messy sales spreadsheets (header detection, column
matching, value cleaning), keeps a versioned monthly sales table, and
computes the standard market reports (brand share by state and capacity
class, model standings, price rankings) plus search, filtering, paging,
totals and CSV export.  Every operator is a DataFrame transformation that
Spark plans and runs across the cluster.
"""

__version__ = "0.1.0"
