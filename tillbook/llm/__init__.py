"""Operators that prepare text corpora for language model training. See README.md in this directory."""
