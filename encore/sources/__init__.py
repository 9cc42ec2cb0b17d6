"""Readers, typed staging and writers for the raw and published tables."""
