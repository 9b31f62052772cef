"""Data quality audits of the inbox, the landing zone and the raw tables."""
