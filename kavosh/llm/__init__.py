"""Operators that turn raw crawled text into training data.

Each module holds one operator with its own interface; ``queries`` holds the
jobs that apply them to whole tables.
"""
