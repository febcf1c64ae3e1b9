"""Prepare text corpora for training language models.

The operators take DataFrames of documents (``doc_id``, ``text``, ``source``) or web pages
(``page_id``, ``url``, ``html``). Unless documented otherwise:

- Words are delimited by ASCII whitespace, and null text is treated as an empty string.
- Text is processed in full, regardless of length.
- An empty input produces an empty result with the usual schema.
- Extra columns may have any name and contain nulls. Operators that return the input rows pass
  them through, overwriting any that share a name with an output column. All other operators
  ignore them.
"""
