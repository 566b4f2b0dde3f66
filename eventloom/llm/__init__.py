"""Operators that prepare a document corpus as training data for language models.

Every operator takes a DataFrame with a bigint `doc_id` and a string `text`, and handles edge cases
as follows unless its own docstring says otherwise:

- Null text is treated as an empty string. Texts are never truncated.
- Each row is a document. A null or duplicate `doc_id` is passed through like any other.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect processing, whatever their names. Operators that filter or rewrite
  documents pass them through unchanged; all other operators drop them.
"""
