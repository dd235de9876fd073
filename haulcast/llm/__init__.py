"""Corpus preparation for language model training: filtering, deduplication, scoring, tokenization and search.

Document DataFrames have ``doc_id`` and ``text`` columns, plus ``lang`` and ``source`` where an operator requires them.
Unless documented otherwise, all operators handle edge cases the same way:

- null text is treated as an empty string, and long text is never truncated;
- invalid UTF-8 bytes, which Spark allows in strings, are treated as the replacement character U+FFFD;
- a null ``doc_id`` stays null and sorts last;
- duplicate input rows produce duplicate output rows;
- empty input produces an empty result with the usual schema;
- extra columns are ignored regardless of name; operators that filter or rewrite documents pass them through.
"""
