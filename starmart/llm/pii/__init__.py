"""Pseudonymises PII with realistic surrogates derived from a secret key, so the text still reads naturally."""
