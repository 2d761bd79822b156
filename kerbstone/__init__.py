"""Profile, clean, encode, enrich and report on road-accident records with PySpark."""

__version__ = "0.1.0"
