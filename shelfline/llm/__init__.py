"""Preparing text corpora for training language models: quality rules, near-duplicate
and repeated-passage detection, personal data, toxicity, HTML extraction, mixing,
packing and exact vector search. ``queries`` binds each operator to the corpus tables."""
