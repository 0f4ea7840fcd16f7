"""Audience building: segment memberships, selections and identity resolution."""
