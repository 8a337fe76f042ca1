"""The corpus operators share the session of the other tests."""
