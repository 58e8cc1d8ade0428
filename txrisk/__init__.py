"""Transaction risk analytics on Apache Spark: archive, features, fraud models, scoring and alerts."""

__version__ = "0.1.0"
