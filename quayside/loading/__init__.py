"""Bulk loading of staged files into typed tables, with error policies and an audit trail."""
