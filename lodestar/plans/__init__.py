"""Domain jobs.  Each job function takes ``(spark, tables_dir)`` plus keyword
parameters, reads the stored tables it needs and returns a DataFrame; the
underlying ``*_from`` functions take DataFrames so they can run on any input."""
