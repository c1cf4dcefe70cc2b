"""Shared test utilities: small catalogs, brute-force reference implementations and result comparison helpers."""
