"""Incremental table updates that apply each delivery without a full rebuild.

Each table supports one writer at a time. To recover from an interrupted update, rerun it.
"""
