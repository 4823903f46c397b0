"""Prepare text corpora for language model training: filtering, deduplication, scanning, mixing and tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- There is one output row per input row. Duplicate rows get the same result, and ids may be null or duplicated.
- Other columns are passed through. An input column with the same name as an output column is overwritten.
- Empty input produces an empty DataFrame with the usual output schema.
"""
