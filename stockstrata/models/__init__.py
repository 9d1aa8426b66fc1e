"""Spark MLlib models trained on Bronze data to improve on the fixed defaults and stock bands."""
