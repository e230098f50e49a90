"""grainline: weekly commodity export-sales analytics on Apache Spark.

The library keeps a store of weekly export records, sliced by commodity and
market year, up to date from a publisher that re-releases whole slices, and
turns it into an enriched fact table and rollups by category, destination and
calendar or market year, with pound units converted to metric tons.

Every job is a PySpark DataFrame plan: lookups are joined by broadcast behind a
row-count bound, aggregates are pre-combined on the map side, and stored
tables are written as new versions so that a stopped job can simply be run
again.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
