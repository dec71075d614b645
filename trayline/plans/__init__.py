"""Jobs: read a snapshot folder, run operators, write new snapshots."""
