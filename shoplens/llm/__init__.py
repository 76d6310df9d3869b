"""Preparing a text corpus for training language models: filtering, linking, mixing and packing."""
