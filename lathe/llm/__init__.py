"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames: filtering (``toxicity``,
``personal_data``), duplicate removal (``exact_dedup``, ``repeats``,
``simhash``, ``near_vectors``), mixing (``mixing``), and output (``packing``,
``token_files``, ``warc``). ``queries`` applies them to a folder of tables.
"""
