"""linetally: batch and streaming analytics over landed text lines, on Spark.

Three kinds of work, all as lazy DataFrame plans of built-in Spark functions:

* word frequencies over a text corpus (counts, top-k, prefix search, export),
* customer and order reporting from raw comma-separated lines (validated and
  typed ingest, monthly counts, listings, joins, averages, data-quality views),
* numeric profiling of a file of numbers (moments, exact medians, histograms).

``linetally.plans`` binds the operators to a folder of line tables,
``linetally.jobs`` holds the stand-alone jobs and ``linetally.streaming`` the
incremental versions.
"""

__version__ = "0.1.0"
