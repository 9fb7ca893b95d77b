"""Preparing text corpora for language-model training.

Sharding, mixing, quality rules, duplicate removal, secret and licence
scans, language identification, fingerprints and tokenisation, each as a
function from DataFrame to DataFrame.  :mod:`brindle.llm.queries` applies
them to a ``documents`` table.
"""
