"""Reusable DataFrame operators: ranks, shares, nesting, versions, clustering."""
