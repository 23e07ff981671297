"""Readers for the rating files, the raw metadata lines and stored model bundles."""
