"""encore: media analytics on Spark.

Turns raw music listening logs and film catalogues into query-ready tables:
typed staging, a listening star schema in three load styles, key-addressed
lookup tables, a merged movie mart with award resolution, quality checks,
streaming refreshes and analyst reports. Everything runs as Spark DataFrame
plans; nothing passes whole tables through the driver.
"""

__version__ = "0.1.0"
