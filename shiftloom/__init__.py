"""Factory event analytics and production planning on Apache Spark."""

__version__ = "0.1.0"
