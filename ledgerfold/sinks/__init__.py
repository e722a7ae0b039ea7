"""Writers for statements, reports, findings and stored tables."""
