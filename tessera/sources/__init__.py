"""Readers: the project's tables, image shard files, message lines and landed text files."""
