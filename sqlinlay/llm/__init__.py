"""Operators that turn a raw text corpus into training data. No other package depends on them."""
