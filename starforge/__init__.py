"""starforge: data-quality and dimensional-modelling jobs for marketplace data on Spark.

The package turns nine raw marketplace tables (customers, geolocation, orders,
order lines, payments, reviews, products, sellers and a category translation
list) into a month-partitioned star schema with an audit trail, and ships the
profiling, validation and reconciliation jobs that keep that warehouse honest.

Layout:

* ``sources``   -- declared raw schemas, readers, CSV ingest and table writers.
* ``functions`` -- Column-level building blocks: text, dates, flags, labels.
* ``operators`` -- DataFrame-level building blocks: keys, medians, checks,
  profiles, fuzzy matching, outliers.
* ``plans``     -- the models and jobs themselves, from staging to marts.
* ``streaming`` -- Structured Streaming jobs over arriving orders.
"""

__version__ = "0.1.0"
