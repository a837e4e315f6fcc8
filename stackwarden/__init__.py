"""Analytics for digital repositories on Spark: catalog, file store, server logs and host checks."""

__version__ = "0.1.0"
