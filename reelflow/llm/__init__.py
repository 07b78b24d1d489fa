"""Training-data operators for text corpora.

Each module holds one operator with its general interface
(DataFrame -> DataFrame) and a thin query ``(spark, folder) -> DataFrame``
that applies it to the ``documents`` table of a folder. Nothing outside this
subpackage depends on it.
"""
