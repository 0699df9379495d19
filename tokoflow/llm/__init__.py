"""Preparation of text corpora for language-model training.

Deduplication, quality and toxicity scoring, language identification,
benchmark decontamination, sequence packing and nearest-neighbour search
over tables of documents. ``jobs`` holds the entry points that read a
folder of tables; every other module holds one operator.
"""
