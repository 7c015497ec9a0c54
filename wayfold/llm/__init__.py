"""Text corpus preparation for language-model training: filtering, deduplication, search, archiving and mixing.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators select only the
columns they need, so extra columns never cause name collisions, and filters preserve their input columns.
"""
