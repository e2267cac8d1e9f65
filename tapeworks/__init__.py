"""Record, decode, store and analyse market-data feeds on Apache Spark."""

__version__ = "0.1.0"
