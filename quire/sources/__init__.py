"""Readers: raw tables, listing cards, search responses, landing files, pages, HTTP fetch."""
