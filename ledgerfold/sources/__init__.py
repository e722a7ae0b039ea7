"""Readers for the billing tables and for folders of .xlsx workbooks."""
