"""reviewlake: customer-review analytics on Apache Spark.

The package loads review feeds (survey CSV, web JSON, external XML),
validates and de-duplicates them into customer, product and review tables,
and reports on ratings, complaints, sentiment, regions, trends and data
quality.  Every operator is a function from DataFrames to DataFrames built
on Spark's own functions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
