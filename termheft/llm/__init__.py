"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. Its operators take a DataFrame of documents
with an integer `doc_id` and a `text` column. See `queries` for a usage example of each operator.
"""
