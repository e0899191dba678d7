"""Operators that prepare text for training language models: scoring, de-duplication, cleaning, formatting and packing."""
