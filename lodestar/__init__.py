"""lodestar: product, market and modelling analytics as Spark jobs.

Every job is a plain function from DataFrames (or a table folder) to a
DataFrame, built with the DataFrame API so that Catalyst plans it and the
work is spread over the cluster.  See README.md for the list of jobs.
"""

__version__ = "0.1.0"
