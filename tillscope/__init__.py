"""tillscope: retail customer and purchase analytics on Apache Spark.

The library turns a shop's raw customer master (``shoppers``), its sales
records (``purchases``) and the CSV feed files they arrive in
(``feed_lines``) into cleaned tables, joins, spend reports, data-quality
checks, streaming jobs and simple models.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own relational operators, so
Catalyst plans it and the work spreads over the cluster.

Layout:

* ``sources``    - reading the stored tables and parsing delivered CSV lines.
* ``functions``  - column expressions: sale dates, weekdays, times, exact sums.
* ``operators``  - DataFrame-to-DataFrame operators (cleaning, joins, reports).
* ``plans``      - named jobs that read a folder of tables and run an operator.
* ``streaming``  - Structured Streaming versions of the ingest and report jobs.
"""

__all__ = ["schemas"]
