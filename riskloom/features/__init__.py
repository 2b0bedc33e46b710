"""Per-transaction and per-customer features computed from the card ledger."""
