"""Sources: CSV files and feed texts in the loader's dialect, workbooks, tables."""
