"""Reusable DataFrame transformations that stay parallel when keys are skewed."""
