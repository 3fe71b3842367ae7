"""Text corpus preprocessing for language model training.

Filtering:      ``html_text``, ``quality_rules``, ``quality_classifier``, ``backoff``
Deduplication:  ``minhash``, ``suffix_dedup``, ``embedding_dedup``
Assembly:       ``mixing``, ``sharding``, ``piece_codec``

``queries`` applies each step to the tables in a data directory. The other modules are helpers.
Nothing outside this package imports it.
"""
