"""Reports on the feeds and stored tables. Names are always matched exactly, and duplicate rows are counted."""
