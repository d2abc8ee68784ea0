"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation: quality and toxicity scoring, exact and near
deduplication, deduplication of embeddings, source mixing, sequence packing,
sharding, training-order shards, text extraction from web pages, benchmark
decontamination, clustering of embeddings and an audit of sources.
``jobs`` applies them to a folder of tables.
"""
