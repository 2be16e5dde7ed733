"""Day-ahead electricity price forecasting across multiple market zones on Apache Spark."""

__version__ = "0.1.0"
