"""fieldqc: Spark jobs that check, clean and monitor key-informant survey data.

The package is organised by what a data team runs:

- ``functions``: column expressions shared by every job (site codes, text
  rendering of values, safe casts, spherical distance, point in polygon).
- ``sources``: reading the landed tables and raw files, and writing results.
- ``operators``: DataFrame-in, DataFrame-out building blocks (timing,
  checks, outliers, corrections, repairs, spatial checks, reports).
- ``plans``: the jobs themselves, each taking ``(spark, folder)`` and
  returning a DataFrame, plus the composed daily, release and repair runs.
- ``streaming``: incremental checking of newly arriving interviews.
"""

__version__ = "0.1.0"
