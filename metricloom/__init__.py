"""Product analytics on Spark: retention, experiments, buyer segments, reports and alerts."""

__version__ = "0.1.0"
