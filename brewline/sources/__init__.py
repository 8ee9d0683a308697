"""Readers for the sales inputs and dimension tables, and the text sink."""
