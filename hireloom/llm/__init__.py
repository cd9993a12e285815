"""Operators that prepare a text corpus for training a language model.

They use the library's shared helpers, but nothing else in the library depends on them.
`hireloom.llm.queries` applies each operator to a directory of corpus tables.
"""
