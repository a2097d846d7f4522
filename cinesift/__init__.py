"""cinesift: recommendation, preference-streaming and catalog-search jobs on Spark.

The package is organised by what each layer does:

* ``sources``   - typed readers for the service's tables and incoming files, and snapshot writers.
* ``functions`` - Column-level helpers (genre tokens, text tokens, cosine, embedding text).
* ``operators`` - DataFrame-in, DataFrame-out building blocks (validation, as-of lookups,
  merges, ranking, search).
* ``plans``     - whole jobs: each reads the tables under a root folder and composes operators.
* ``streaming`` - Structured Streaming jobs built from the same operators.
"""

__version__ = "0.1.0"
