"""tripmart: turn raw yellow-cab trip feeds into reporting tables with Spark.

The library loads trip feeds in three yearly layouts (bronze), conforms them
to one 18-column schema with zone ids assigned by a distributed
point-in-polygon join (silver), and derives fact and dimension tables and
reports from that (gold).  Every step is a DataFrame function built from
Spark's own operators; input and output locations are always arguments.

Subpackages:

* ``functions`` - column expressions: code books, lenient number parsing.
* ``operators`` - DataFrame transformations: conforming, the zone join,
  star-schema tables, quality reports, analytics, graph and model jobs.
* ``sources``   - readers and writers: CSV feeds, landing text, tables.
* ``plans``     - layer jobs (bronze, silver, gold, full refresh) and the
  named queries that run them over a folder of input tables.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
