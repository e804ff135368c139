"""DataFrame -> DataFrame jobs. Each takes and returns DataFrames and passes unknown columns through."""
