"""starmart: dimensional ELT and sales analytics on Apache Spark.

The library lands raw marketplace exports (customers, sellers, products,
orders, items, payments, reviews, geolocation) as staging tables, profiles
and cleans them, builds a star schema (a calendar, five dimensions and an
item-grain sales fact) with deterministic surrogate keys, validates its keys
and column contracts, and reports on revenue, rankings, payment mix,
delivery performance and customer satisfaction.

Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans and optimises the whole chain.

Packages:

* ``starmart.sources``   -- staging schemas, CSV landing, Parquet table I/O.
* ``starmart.functions`` -- column expressions: cleaning, parsing, rounding,
  calendar attributes, collation folding.
* ``starmart.operators`` -- generic DataFrame operators: surrogate keys,
  conformed labels, quality checks, slowly changing history, merges, geo.
* ``starmart.plans``     -- the sales model: staging, dimensions, fact,
  warehouse refresh, reports, analytics and models.
* ``starmart.streaming`` -- Structured Streaming ingestion jobs.
"""

__version__ = "0.1.0"
