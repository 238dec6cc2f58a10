"""Operators that prepare text corpora for training: filtering, matching, deduplication, mixing."""
