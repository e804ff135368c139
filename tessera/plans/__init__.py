"""Whole jobs over a folder of the project's tables.

Each function takes a SparkSession and the folder holding the tables (plus
optional parameters) and returns the job's result as a DataFrame. Jobs that
must also write tables or models do so under the session's checkpoint root.
"""
