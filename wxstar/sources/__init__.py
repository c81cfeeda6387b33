"""Readers of the landed tables, the response gate and decoder, and the fetcher."""
