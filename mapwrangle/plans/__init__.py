"""Whole jobs over a folder of source tables.

Every function here takes a SparkSession and the folder holding the raw element tables
(``osm_node``, ``osm_way``, ``osm_relation``, ``osm_extract_files`` as Parquet) and returns a
DataFrame. Jobs that write tables put them in the session's shared checkpoint folder.
"""
