"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have an integer `doc_id` and a `text` column; web
pages have an integer `page_id` plus `url` and `html` columns. Extra columns are allowed. Operators
that add result columns overwrite input columns of the same name and preserve the rest.

The warehouse does not depend on this package.
"""
