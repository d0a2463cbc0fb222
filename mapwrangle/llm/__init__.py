"""Preparing text corpora for language-model training: cleaning, deduplication, decontamination,
scoring, classification, packing, sharding and archiving of documents with Spark.

Every operator takes a DataFrame and column names and returns a DataFrame; ``jobs`` holds one function
per job over a folder of corpus tables. Nothing else in the library depends on this subpackage.
"""
