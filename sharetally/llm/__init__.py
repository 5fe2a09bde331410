"""Preparation of web text for language-model training, as Spark jobs.

Each module holds one operator over a table of documents, pages or vectors.
They share these rules:

- a null text counts as an empty one;
- columns an operator does not name are ignored, whatever they are called;
- an empty table gives an empty result with the full schema;
- work tables go to the folder named by ``spark.checkpoint.dir``, so a lost
  executor costs the recomputation of its own tasks only.
"""
