"""scorelake: Spark jobs that turn fetched web tables and club file exports into clean sports datasets.

Subpackages:

* ``sources``   - readers for page collections (HTML tables), delimited exports, workbooks, Parquet and stored tables
* ``functions`` - column expressions for field parsing (scores, ids, minutes, dates)
* ``operators`` - DataFrame operators: projections, reshaping, joins, de-duplication, ordinals
* ``sinks``     - load modes: append by new keys, full refresh, slice replace, versioned files
* ``plans``     - the finished datasets and reports built from those pieces
* ``streaming`` - Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
