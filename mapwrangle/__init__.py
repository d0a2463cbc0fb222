"""mapwrangle: clean, shape, check, store and report on crowd-sourced street-map extracts with Spark.

The package turns raw map elements (nodes, ways, relations as an XML extract delivers them) into five
typed tables -- node, node_tags, way, way_nodes, way_tags -- and answers questions about them with
DataFrame operations only.

Sub-packages:

* ``functions``  -- Column -> Column building blocks (trimming, number parsing, tag-key splitting,
  street-name cleaning).
* ``sources``    -- readers and writers: raw element tables, XML extract files, CSV.
* ``operators``  -- DataFrame -> DataFrame steps: shaping, validation, integrity checks, reports.
* ``plans``      -- whole jobs over a folder of source tables, one function per job.
* ``streaming``  -- Structured Streaming ingestion of extract files as they land.
"""

__version__ = "0.1.0"
