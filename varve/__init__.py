"""Varve: PySpark jobs for a medallion data lake of stock quotes and flight records."""

__version__ = "0.1.0"
