"""Campus analytics on Spark.

Student reports (exam verdicts, activity alarms, faculty averages), feed operators
(running totals, running leaders, event-time sessions, user reduces and aggregates),
row validation and data-quality checks, batch and Structured Streaming forms, and
Parquet and JDBC sources and sinks.  Every job is a plain function over DataFrames.
"""

__all__ = ["schemas"]
