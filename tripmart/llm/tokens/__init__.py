"""Encoding, decoding and counting tokens with published vocabularies."""
