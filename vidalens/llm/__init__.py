"""Operators that turn a raw corpus into training data. Nothing else in vidalens depends on them."""
