"""The operators share the session of the other tests."""
