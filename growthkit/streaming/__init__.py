"""Structured Streaming jobs over the event log: ingest, daily active users,
onboarding funnel and session rollups, all checkpointed and restart-safe."""
