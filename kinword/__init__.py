"""kinword: word frequencies over large text collections and friend
recommendations over large social graphs, written as Spark DataFrame jobs.

Subpackages:

* ``functions`` -- column expressions (tokenizers, ID validation, text normalization).
* ``sources``   -- readers: named Parquet tables, raw text bytes, adjacency text.
* ``sinks``     -- text writers for counts, recommendations and adjacency lists.
* ``operators`` -- DataFrame -> DataFrame building blocks (text, graph, events, sketches).
* ``plans``     -- complete jobs that read a folder of tables and return a result.
* ``streaming`` -- Structured Streaming versions of the counting and graph jobs.
"""

__version__ = "0.1.0"
