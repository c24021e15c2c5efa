"""leadlens: lead-conversion scoring and monitoring on Spark.

Ingest and profile raw lead exports, build features, train and evaluate a
random-forest model, score tables and file streams with it, and monitor the
served scores (quality, drift, calibration, fairness, rollout).
"""

__version__ = "0.1.0"
