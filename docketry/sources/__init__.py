"""Data sources: landing tables, folders of saved files, documents and court websites."""
