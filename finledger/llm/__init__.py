"""Training-data preparation over a table of documents (``doc_id, text, lang, source, n_chars``).

Each module holds one operation on whole corpora: language identification, secret and personal-data
scans, source mixing, byte-level BPE, fingerprints, near-duplicate and repeated-passage removal and
quality rules.  ``queries`` applies them to the ``documents`` table of a data folder.
"""
