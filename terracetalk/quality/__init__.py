"""Data quality audits for rows that the reports drop, miscount or split."""
