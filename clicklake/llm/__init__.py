"""Operators for preparing text corpora to train language models.

Each module holds one operator on ``documents`` (columns ``doc_id`` and
``text``, others ignored) or ``embeddings``, and the query that applies it to
a whole table: exact top-k search, near-duplicate groups, document
fingerprints, license notices, sequence packing, repeated passages, language
model scores, language identification, source mixing, toxicity scores, draws towards
a target collection, best-fit packing and periodic runs.

The package must be importable on the executors.
"""
