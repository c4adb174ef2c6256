"""A PySpark chess lakehouse that turns raw PGN into statistics, training samples and models."""

__version__ = "0.1.0"
