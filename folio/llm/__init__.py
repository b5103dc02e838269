"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents: cleaning lines,
removing repeated or near-repeated text, scoring quality and likelihood,
counting tokens and packing sequences. ``folio.llm.jobs`` applies them to
the tables of a folder.
"""
