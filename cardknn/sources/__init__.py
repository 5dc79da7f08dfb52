"""Readers and writers: input tables, raw and hand-off text, reports, stores."""
