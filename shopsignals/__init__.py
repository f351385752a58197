"""Product-interest signals and shop analytics from web access logs, on Apache Spark."""

__version__ = "0.1.0"
