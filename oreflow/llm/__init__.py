"""Operators for preparing language model training data from a table of documents.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- each input row is returned once, with new columns appended after the input columns;
- a new column replaces any input column of the same name, and no other name collisions can occur;
- null text is treated as empty, text is never truncated, and empty input produces an empty result;
- words are delimited by ASCII whitespace;
- "earlier" means a lower ``doc_id``. Rows with a null or duplicate ID are treated as separate documents: null IDs sort
  last, and ties are broken by a hash of the text. For identical rows, one is still treated as earlier.
"""
