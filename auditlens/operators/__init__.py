"""DataFrame -> DataFrame operators over the audit log."""
