"""Structured Streaming jobs over arriving tickets and timetable rows."""
