"""Operators that prepare text, chat, page and embedding tables for training language models."""
