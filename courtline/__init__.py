"""courtline: box-score pages to typed tables, models and daily score forecasts on Spark.

Every public job is a function of DataFrames (or of a folder of Parquet tables) that
returns a DataFrame; nothing is collected to the driver except model parameters and
small control values.
"""

__version__ = "0.1.0"
