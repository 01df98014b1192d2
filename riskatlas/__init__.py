"""riskatlas: country risk analytics over daily news-event feeds, on Spark.

The library turns the raw daily event export and the "counts" export of a
global news-event feed into clean, date-partitioned tables, curated tables,
data profiles, a per-country risk index (mentions times tone), and regression
models that predict that index.  Every operator is a plain
DataFrame-to-DataFrame function, so jobs compose with ``df.transform`` and
let Catalyst plan the whole chain.

Subpackages:

* ``functions`` - column expressions (date parsing, code cleaning, typing,
  calendar features, request/response parsing).
* ``sources``   - readers and writers: tab-separated raw files, the Parquet
  lake, dimension files, index pages, zip archives, JDBC.
* ``operators`` - cleaning, analysis tables, aggregations, joins, rankings,
  profiles, statistics and models.
* ``plans``     - runnable jobs that wire sources and operators together over
  a folder of input tables.
* ``streaming`` - incremental (file-stream) versions of the cleaning job and
  of the country risk index.
"""

__version__ = "0.1.0"
