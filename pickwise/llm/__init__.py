"""Operators that prepare text, link and vector tables for language-model training."""
