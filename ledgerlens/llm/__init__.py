"""Preparation of training text and vectors for language models.

Each module is one operator over DataFrames: neighbour search, language
identification, tokenising, benchmark decontamination, language-model scores,
toxicity, token counts, near-duplicate removal, preference formatting, URL filters,
hard negatives, repeated passages and spelling variants. ``jobs`` applies them to a folder of tables.
"""
