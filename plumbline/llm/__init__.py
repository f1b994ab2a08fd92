"""Prepare text corpora for language-model training: filtering, deduplication, tokenization and layout.

Nothing else in Plumbline depends on this package. Its operators share these conventions:

- They read the columns named by ``id_col`` and ``text_col`` (``doc_id`` and ``text`` by default) and
  output the id as ``doc_id``. Other input columns are ignored, whatever their names. Operators that
  pass input columns through overwrite any that share a name with an output column.
- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows produce duplicate results, and empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so they survive executor loss.
"""
