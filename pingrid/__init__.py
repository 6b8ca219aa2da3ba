"""Location analytics on API logs and survey submissions, built on PySpark."""

__version__ = "0.1.0"
