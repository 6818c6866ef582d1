"""commerce_marts: Spark jobs that turn raw online-marketplace data into tested analytics marts.

Layers, each a plain function over DataFrames:

* ``sources``   -- raw file loaders (CSV, saved JSON answers) and table readers.
* ``functions`` -- Column expressions: text cleaning, casts, keys, pseudonymisation, time, geo.
* ``operators`` -- reusable relational building blocks: ordered de-duplication, upserts,
  versioned tables, as-of lookups, connected components, size-checked broadcasts.
* ``plans``     -- the staging models, marts, data tests and analytics reports.
* ``streaming`` -- Structured Streaming variants of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
