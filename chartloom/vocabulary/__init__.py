"""Vocabulary operations: code-to-concept mapping, concept hierarchies and release diffs."""
