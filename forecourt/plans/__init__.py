"""Named jobs: each reads the tables of a data folder and returns a DataFrame.

Every job is a function of ``(spark, data_dir)``; parameters keep the
defaults a caller of the original procedures would use and can be changed
through keyword arguments. Jobs whose result can be stated in SQL carry that
SQL beside them as a constant (DuckDB dialect, over views named after the
tables); the test suite runs both and compares.
"""
