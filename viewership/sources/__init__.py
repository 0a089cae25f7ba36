"""Readers of landed tables, document decoders and the table store."""
