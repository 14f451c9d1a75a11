"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames: source mixing, repeated
passages, near-duplicates, benchmark decontamination, URL filtering,
pseudonyms, toxicity and quality scores, repetition rules, chat formatting,
repair and prefix tree of conversations and nearest vectors.  ``ledgerlens.llm.reports`` applies them to a folder of corpus
tables.  Nothing outside this subpackage imports it.
"""
