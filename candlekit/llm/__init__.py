"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (or web pages) and can be used alone;
:mod:`candlekit.llm.jobs` runs them over a folder of Parquet tables. Nothing else in the
library depends on this subpackage.
"""
