"""Readers, writers and loaders: file formats, delimited text, raw track lines, activity export."""
