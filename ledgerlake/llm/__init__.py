"""Operators for preparing language-model training text at scale.

Each module holds one operator (``DataFrame -> DataFrame``) and the thin job
``(spark, folder) -> DataFrame`` that applies it to its table.  Nothing
outside this subpackage imports it.
"""
