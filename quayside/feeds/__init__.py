"""Definitions of the warehouse's inbound file feeds: landing folders, formats and schemas."""
