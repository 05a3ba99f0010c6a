"""Structured Streaming: the medallion writer, replay of a landed topic, running tables and
watermarked event-time windows."""
