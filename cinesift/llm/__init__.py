"""Operators that prepare text corpora for language-model training, and their whole-table queries."""
