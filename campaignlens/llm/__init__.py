"""Preparation of training text: each module holds one operator on a table of documents."""
