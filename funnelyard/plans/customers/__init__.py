"""Customer-level analysis: loyalty, value, retention and history."""
