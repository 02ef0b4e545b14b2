"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

``html``     main-text extraction from web pages
``filters``  URL rules, secrets, toxicity and benchmark contamination
``dedup``    exact duplicates, near-duplicates and repeated passages
``tokens``   encoding, decoding and counting tokens

Operators select the columns they need by name (``doc_id`` and ``text``, or ``page_id``, ``url``
and ``html``) and ignore all others, regardless of name. Null text is treated as an empty string,
and empty input produces empty output. Each operator documents its other edge cases.
"""
