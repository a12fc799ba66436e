"""Prepare a text corpus for language model training: deduplication, filtering, mixing and packaging.

The operators take a DataFrame of documents with at least an integer `doc_id` and a `text` column. Unless documented
otherwise, an operator returns every input row once with its output columns added, and these rules apply:

- A null text is treated as empty, and a null `doc_id` sorts last.
- Rows with the same id and text are duplicates of one document and get the same result.
- Rows with the same id but different texts are distinct documents, with ties broken by a hash of the text.
- Other columns pass through unchanged. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
