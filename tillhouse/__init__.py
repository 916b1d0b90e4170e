"""A PySpark retail sales warehouse that loads till files into a validated star schema."""

__version__ = "0.1.0"
