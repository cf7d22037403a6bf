"""Operators that prepare text for training language models: filters, deduplication,
decontamination, private-data surrogates, token files, packing and chat formatting."""
