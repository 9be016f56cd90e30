"""tidemark: build analytics tables with Spark and keep them current.

A model is a DataFrame or a Spark SQL query. tidemark stores it as a table or a
view, keeps a table current by merge, delete+insert or append past a
high-water mark, casts text to declared warehouse types, checks keys for
repeats and NULLs, and reports on a warehouse's catalog, all as ordinary
DataFrame plans over Parquet.
"""

__version__ = "0.1.0"
