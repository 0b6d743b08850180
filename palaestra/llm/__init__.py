"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator that takes DataFrames and returns a DataFrame:

``token_counts``     tokens of every text under a BPE vocabulary
``segmentations``    distinct sampled segmentations, and decoding of them
``near_duplicates``  groups of texts whose word shingles largely agree
``shingle_join``     the same groups by an exact join, missing no link
``repeats``          removal of long passages that occur more than once
``contamination``    texts that hold questions of a benchmark, also re-parameterised
``toxicity``         a convolutional classifier with thresholds by language
``licenses``         licence statements in files
``archives``         conversion of ARC archives to WARC, and reading them
``url_lists``        captures checked against dated list entries
``nearest``          exact top-k search by inner product
``hard_negatives``   vectors of other labels that score high against an anchor
``periodic_runs``    stretches of words that repeat with a period
"""
