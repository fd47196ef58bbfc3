"""Weather and baseball analytics on Spark: historical game outcomes in weather like today's."""

__version__ = "0.1.0"
