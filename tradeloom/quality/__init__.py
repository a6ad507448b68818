"""Read-only data quality audits of job inputs, dropped rows and assumptions."""
