"""questlake: a Spark-native lakehouse for video-game telemetry.

Landed JSON drops of game records and play-session records flow through three
layers: bronze (as landed), silver (cleaned) and gold (reports).  Every
transform is a DataFrame -> DataFrame function built from Spark SQL built-in
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation; the only driver-side work is small metadata
(catalog swaps, model coefficients).
"""

__version__ = "0.1.0"
