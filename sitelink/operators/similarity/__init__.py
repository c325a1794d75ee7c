"""Trigram similarity joins.

``join`` is the exact join within blocks, ``prefix_index`` speeds it up for large blocks, and
``minhash`` is the approximate join for searches without a blocking key. All three prune most
candidate pairs cheaply, using ``fingerprints`` or ``postings``, and score the remainder exactly.
"""
