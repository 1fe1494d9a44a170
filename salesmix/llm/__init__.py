"""Operators that turn a raw text corpus into training data for language models.

    exact_dedup    exact deduplication against snapshots, prefiltered by binary fuse filters
    jaccard_join   near-duplicate detection using a chosen-path join on word shingles
    language_id    a hashed subword classifier with calibrated rejection
    toxicity       class-conditional Kneser-Ney models
    url_filter     allowlist and blocklist globs, evaluated as one bit-parallel automaton
    warc_source    web archives as a Spark data source; `page_archive` writes pages to them
    token_counts   the exact token count of every prefix of a text
    mixing         downsampling and upsampling of sources to target weights
    packing        best-fit packing of token chunks into sequences
    top_k          exact vector search, pruned by segment statistics

`queries` runs each on a directory of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
