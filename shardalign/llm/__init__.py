"""Operators that prepare text collections for training language models.

Each module holds one operator with a general interface, and one function of a
session and a folder of tables that applies it to a whole table:

- ``token_counts``: exact token counts of a byte-level BPE vocabulary.
- ``mixing``: choose documents so that every source meets a target weight.
- ``languages``: language identification from text, markup, address and host.
- ``fingerprints``: order-free text fingerprints from closed syncmers.
- ``similar_sets``: near-duplicate classes by a chosen-path similarity join.
- ``toxicity``: toxic passages by maximum-scoring segments.
- ``quality``: a quality classifier trained by two views that teach each other.
- ``hamming``: exact nearest neighbours of binary codes.
- ``url_rules``: allow and block rules for URLs.
- ``packing``: token sequences of fixed length with little padding.
"""
