"""Readers: raw line files, stored line tables and the typed trip and
observation tables derived from them."""
