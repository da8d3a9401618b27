"""Preparing text corpora for training language models.

Each module holds one operator: language identification, toxicity scores, near-duplicate
detection, benchmark decontamination, sequence packing, token storage, document
fingerprints, URL filters, archive conversion and n-gram language-model scores.
Nothing else in the library depends on this subpackage.
"""
