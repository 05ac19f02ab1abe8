"""Readers and writers for landed bars, vendor files, security-file extracts, macro series and universes."""
