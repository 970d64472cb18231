"""Annals loads change feeds into a data lake and maintains SCD Type 2 history tables on Apache Spark."""

__version__ = "0.1.0"
