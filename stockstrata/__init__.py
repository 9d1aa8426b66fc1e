"""Bronze, Silver and Gold stock analytics for retail product feeds, on PySpark."""

__version__ = "0.1.0"
