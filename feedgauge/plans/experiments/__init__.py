"""Controlled experiments: user assignment, split validation and CTR effect measurement."""
