"""Campaign attribution on Spark: sessions, journeys, credit models and ROI reports."""

__version__ = "0.1.0"
