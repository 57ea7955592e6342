"""Community detection on shared-item graphs, as PySpark jobs and DataFrame operators."""

__version__ = "0.1.0"
