"""Preparation of training text at scale: extraction, cleaning, deduplication, packing and sharding.

Every operator takes and returns DataFrames.  Documents are rows with an
identifier (``doc_id``) and a ``text``; other columns pass through untouched.
Each module's docstring states what the operator does with missing values,
empty texts and repeated rows.
"""
