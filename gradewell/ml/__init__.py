"""Boosted-tree grade models: storage, scoring, training and tuning."""
