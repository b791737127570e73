"""Operators that prepare text corpora for training language models.

``language``        language identification
``toxicity``        toxicity classification
``language_model``  likelihood scoring with a model trained on the corpus
``token_counts``    token counts per document
``fingerprints``    incrementally updatable hashes of a document's paragraphs
``simhash``         near-duplicate detection
``url_filter``      host and path allowlists and blocklists
``nearest``         exact nearest-neighbor search over embeddings
``mixing``          source mixing to target proportions
``packing``         packing into fixed-length training sequences
``plans``           predefined jobs that run each operator on a directory of Parquet tables

Documents are DataFrames with a ``text`` column, plus a ``doc_id`` where the output references them.
No operator truncates its input texts, and empty input produces an empty result with the expected
schema. The rest of tallylog does not depend on this package.
"""
