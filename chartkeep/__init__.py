"""chartkeep: a daily music-chart warehouse built on Spark DataFrames.

Raw chart and per-artist API responses go in; typed staging tables, type 2
slowly changing dimensions (artists, tracks, albums, tags) and daily fact
tables come out.  Every step is a function from DataFrames to DataFrames,
with reads and writes kept at the edges (``chartkeep.sources``).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
