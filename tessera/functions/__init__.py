"""Column builders: JSON decoding, text analysis, geometry and time helpers."""
