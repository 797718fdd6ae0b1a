"""DataFrame -> DataFrame operators over presence, sessions and achievements."""
