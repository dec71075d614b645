"""DataFrame-to-DataFrame operators over the cafeteria tables."""
