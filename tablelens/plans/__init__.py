"""Jobs: whole analyses over named tables, and the exploration pipeline."""
