"""Reusable DataFrame steps: size-checked broadcasts, sister-group roles, keyed appends."""
