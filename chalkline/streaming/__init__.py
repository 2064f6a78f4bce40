"""Structured Streaming jobs that keep warehouse tables current as files arrive."""
