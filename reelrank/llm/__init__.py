"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, token output.

Each module holds one operator (DataFrame in, DataFrame out) and, where it is a job of its own,
a function of ``(spark, data_dir)`` that applies it to the stored tables with production settings.
"""
