"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames: quality classification,
near-duplicate detection, repeated-passage removal, benchmark
decontamination, sequence packing, likelihood scoring, main-text extraction,
web archives, URL lists, embedding near-duplicates, source mixing, embedding
whitening and conversation repair.  Functions taking
``(spark, folder)`` apply an operator to the tables of a folder.
"""
