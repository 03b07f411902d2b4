"""linkrank: link-graph ranking and keyed-data jobs written with the Spark DataFrame API.

Subpackages:

- ``functions``: Column expressions (tokenising, integer parsing, labels).
- ``sources``: readers and writers (in-link text, link matrices, text and number files, snapshots).
- ``operators``: DataFrame-to-DataFrame operators (graph statistics, PageRank, random walks,
  keyed aggregates, versioned cells).
- ``plans``: complete jobs that read the input tables of a folder and return one result DataFrame.
- ``streaming``: Structured Streaming jobs that ingest arriving rows exactly once.
"""

from linkrank.operators.graph import Graph

__all__ = ["Graph"]
