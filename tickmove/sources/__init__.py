"""Readers for the tick tables, the message log and the stand-in event ticks."""
