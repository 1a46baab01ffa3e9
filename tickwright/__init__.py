"""tickwright: market-tick analytics on Apache Spark.

Turns raw exchange ticker frames and tick-topic records into validated tick
tables, builds open-high-low-close candles of any width in batch or with
Structured Streaming, keeps each symbol's latest price current, and answers the
queries a price dashboard asks: price change, statistics, series, histograms,
heatmaps, alerts and data-quality reports.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial (map-side) aggregation before each shuffle.
"""

__version__ = "0.1.0"
