"""Operators that prepare text, dialogues and vectors for training language models."""
