"""relkit: relational reporting and batch table maintenance on Spark DataFrames."""

__version__ = "0.1.0"
