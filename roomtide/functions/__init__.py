"""Column expressions: time, JSON payloads and validation rules."""
