"""Preparing text for language-model training: filters, deduplication, packing and sharding of documents.

Every operator takes a DataFrame of documents and the names of its columns,
works on whole texts and all rows, and keeps its intermediate tables in the
shared folder named by ``spark.checkpoint.dir``.
"""
