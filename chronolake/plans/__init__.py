"""Predefined jobs and reports. Each takes a SparkSession and a feed directory and returns a DataFrame.

Jobs that write tables also accept a lake ``root`` and can be rerun against it. If it is omitted, they create a new
lake under ``spark.checkpoint.dir``. ``sql`` provides the plain SQL reference implementations that the jobs and reports
are tested against.
"""
