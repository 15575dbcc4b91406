"""Bronze, silver and gold data jobs on PySpark."""

__version__ = "0.1.0"
