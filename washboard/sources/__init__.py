"""Readers and writers: input tables, upload grids, the sales table, exports."""
