"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

Row-wise operators append their output columns to the input DataFrame. They preserve all rows, including duplicates,
and all other columns; an input column with the same name as an output column is overwritten. Operators that compare
documents require the columns ``doc_id`` (an integer) and ``text``. All operators treat null text as empty, and define
a word as a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
