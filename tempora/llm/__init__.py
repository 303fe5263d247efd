"""Preparation of training text: scoring, filtering, de-duplication, counting and packing of documents."""
