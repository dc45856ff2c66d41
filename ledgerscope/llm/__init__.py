"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface; ``jobs`` applies the operators to the tables of a source folder.
Nothing else in the library imports this subpackage.
"""
