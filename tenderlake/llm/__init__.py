"""Operators that prepare a text corpus for training a language model.

All except `chat` take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
an operator documents otherwise, edge cases are handled as follows:

- Null text is treated as empty. There is no length limit, and text is never truncated.
- A null `doc_id` is treated as an ordinary ID and sorts last.
- Rows with the same `doc_id` and `text` are duplicates of one document and get the same result.
  Rows that share only an ID are distinct documents, ordered by a hash of their text.
- Empty input produces an empty result with the usual schema.
- Other columns pass through unchanged regardless of name, unless one collides with an output
  column, which overwrites it. Filters do not add or overwrite columns.

Nothing outside this package imports it.
"""
