"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames:
``packing``, ``html_text``, ``language``, ``chunk_dedup``, ``near_duplicates``,
``pieces``, ``chat``, ``winnowing``, ``quality_model`` and ``quality_rules``.
``jobs`` applies them to a folder of tables.
"""
