"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents and, at its end, the job that runs
the operator over the ``documents`` table of a lake. The operators are independent of the
reporting marts; they share the lake's path and checkpoint conventions only.
"""
