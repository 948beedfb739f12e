"""Read-only reports on sources, the control table and the audit log."""
