"""Weather-caused flight delay on Apache Spark: catalog matching, enrichment, reports and forest models."""

__version__ = "0.1.0"
