"""PII detection using fixed rules, extended by a skip-chain conditional random field (CRF).

`tagger` is the entry point. `rules` matches fixed-format PII, `graph` converts a text to CRF nodes
and edges, `crf` implements inference and training, and `examples` generates annotated training data.
"""
