"""Prepare a text corpus for language-model training: filter, deduplicate, mix and tokenize.

Documents are rows with an integer `doc_id` and a `text`; some operators also read `lang` and
`source`. A *word* is a sequence of characters other than ASCII whitespace. Offsets are zero-based,
end-exclusive and measured in code points.

All operators follow these rules and document any additional ones:

- Null text is treated as empty, and text is never truncated, regardless of length.
- An empty input produces an empty result with the usual schema.
- IDs may be missing or duplicated.
- Extra columns never affect an operator, regardless of their names. Columns added by an operator
  overwrite input columns of the same name.
"""
