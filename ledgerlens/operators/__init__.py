"""DataFrame operators of the audit study."""
