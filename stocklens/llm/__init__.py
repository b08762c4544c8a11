"""Preparing text corpora for language-model training.

Each module holds one operator: near-duplicate and repeated-passage removal,
quality, toxicity and URL filters, main-text extraction, benchmark
decontamination, token counting and sequence packing. ``queries`` applies
them to a folder of tables.
"""
