"""Data sources: relational databases, upload inboxes and folder listings."""
