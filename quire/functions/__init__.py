"""Column expressions and small per-row helpers (HTML, CSV text)."""
