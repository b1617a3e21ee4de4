"""tablecraft: data wrangling and exploratory analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   -- typed readers and writers (Parquet, JSON Lines, CSV, text).
* ``functions`` -- column-level helpers (tokens, number parsing, rounding,
  distribution functions, stemming, HTML extraction).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks
  (cleaning, joins, aggregation, windows, reshaping, sampling, statistics).
* ``plans``     -- the analytics jobs themselves, one module per data domain.
* ``streaming`` -- incremental versions of jobs driven by Structured Streaming.
"""

__version__ = "0.1.0"
