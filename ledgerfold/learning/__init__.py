"""Models trained on complete rows to infer the values missing from incomplete rows."""
