"""Readers for ERP tables and extracts, always with explicit schemas."""
