"""A layered Spark warehouse for country, weather, air-quality and water-meter data."""

__version__ = "0.1.0"
