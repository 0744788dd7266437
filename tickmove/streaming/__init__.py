"""The continuous price-move job: a stateful per-key function behind a Structured Streaming query."""
