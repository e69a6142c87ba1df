"""Readers of the landed tables and decoders of the JSON they hold."""
