"""Readers for tables, folders, HTML pages, workbooks and zip files."""
