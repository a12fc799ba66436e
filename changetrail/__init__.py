"""PySpark analytics for tracking sales quote changes using audit trails and snapshots."""

__version__ = "0.1.0"
