"""Readers and writers for gene-caller, profile-search, label and library files."""
