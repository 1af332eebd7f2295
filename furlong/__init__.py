"""Race analytics on Spark: parse downloaded text reports and predict the winner of each race."""

__version__ = "0.1.0"
