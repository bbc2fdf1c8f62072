"""Operators that turn a raw web corpus into training data for language models.

Documents are DataFrames with a bigint ``doc_id`` and a ``text`` column. Annotating operators preserve all rows and
columns, except that they overwrite columns with the same names as their outputs. Null text is treated as empty.
``python -m insightmill.llm --help`` lists the jobs.
"""
