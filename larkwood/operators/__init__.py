"""Reusable DataFrame transformations.

`relational` and `vectors` provide general-purpose operators that tolerate key skew. `listening`,
`recommender` and `classifier` build domain-specific operators on top of them.
"""
