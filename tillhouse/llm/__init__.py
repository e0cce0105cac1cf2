"""Text preprocessing for LLM training: extraction, filtering, deduplication and encoding.

A documents table has an integer `doc_id` and a string `text`; a web pages table has an integer
`page_id` and the strings `url` and `html`. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- text is never truncated, regardless of length;
- each row is a separate document, even if its id is null or duplicated, and null ids sort last;
- empty input produces an empty result with the usual schema;
- an operator that adds columns overwrites existing columns of the same name and keeps the rest.

Nothing else in the library depends on this package.
"""
