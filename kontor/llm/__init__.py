"""Operators that prepare text corpora, web pages and vectors for training language models."""
