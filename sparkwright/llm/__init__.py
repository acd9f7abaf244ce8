"""Training-data operators: quality, language, fingerprints, near-duplicates,
token counts, URL rules, nearest vectors, source mixing and sequence packing.

Each module holds one operator with a general DataFrame interface;
``llm.jobs`` applies them to the tables of a data folder.
"""
