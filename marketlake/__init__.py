"""Spark-native market data engine: landed bars to cleaned panels, features, portfolios and models."""

__version__ = "0.1.0"
