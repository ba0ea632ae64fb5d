"""Recommendation serving: rank all candidate movies for users, groups and requests with a model."""
