"""Column expressions for log lines, payloads, messages, text and time."""
