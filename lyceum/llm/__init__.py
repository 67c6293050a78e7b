"""Operators that prepare text and embeddings for training language models. The warehouse does not depend on them."""
