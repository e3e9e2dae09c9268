"""Operations that prepare text for language-model training.

Each module holds one operator with a general interface (any table, any
column names) and the thin job that applies it to the ``documents``,
``pages``, ``labels`` and ``benchmark`` tables of a folder.

Rules shared by all operators:

* a NULL text counts as an empty text, and is never dropped;
* columns that an operator does not need may have any name and type;
* work is spread by Spark; Python sees one Arrow batch at a time, and what is
  sent to every task (vocabularies, small models, tables of fixed size) has a
  bound that does not depend on the number of documents;
* small intermediate tables that are read twice are written to the session's
  ``spark.checkpoint.dir``, so a lost executor costs a re-read and not a
  recomputation.
"""
