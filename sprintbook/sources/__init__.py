"""Readers and writers: plan sheets (CSV, workbooks), table scans, exports."""
