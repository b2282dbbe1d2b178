"""tripscope: travel review and destination analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   readers and writers (Parquet tables, CSV/TSV files, JDBC, wide-column cells)
* ``functions`` column-expression helpers, patterns and word lists
* ``operators`` DataFrame-to-DataFrame building blocks (cleaning, joins, reports, text)
* ``plans``     named jobs over a folder of input tables, one function per query
* ``streaming`` restartable Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
