"""syncwell: change-data-capture, replica maintenance and request serving on Spark DataFrames.

Every operator is a function from DataFrames to DataFrames, so the same code runs in batch jobs and
inside Structured Streaming micro-batches.  See README.md for the module map.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
