"""Data quality audits that flag suspect records before they distort the rankings."""
