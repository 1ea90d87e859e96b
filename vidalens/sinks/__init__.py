"""Atomic writers that never expose partially written output."""
