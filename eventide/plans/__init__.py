"""Named jobs: each is a function of ``(spark, base)`` returning a DataFrame."""
