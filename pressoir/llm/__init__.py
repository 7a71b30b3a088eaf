"""Operators that prepare text for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and, at its end, the job
that applies it to a whole stored ``documents`` table.  Documents have the columns ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``; every text is processed whole.
"""
