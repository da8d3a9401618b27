"""Readers and writers: snapshot tables, CSV and workbook files, exports."""
