"""Operators that prepare text for language-model training: filtering, de-duplication, counting, packing."""
