"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (doc_id, text, ...) or an
``embeddings`` table, with its own general interface, and a function of
(spark, folder) that applies it to a whole landed table with production settings."""
