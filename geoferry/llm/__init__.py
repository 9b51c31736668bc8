"""Operators that prepare text for training language models.

Each module holds one operator; ``corpus_pipeline.py`` chains five of them.
"""
